"""Jobs: entry points that read the input tables of a data folder and run the
operators end to end. Each ``(spark, data_dir)`` function returns a DataFrame.
"""
