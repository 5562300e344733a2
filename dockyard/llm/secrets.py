"""Secrets in text: fixed rules, and character models that tell random strings from words.

Three rules name the usual forms: a value assigned to a telling name, a cloud
access key, a long hexadecimal string. Other secrets have no fixed form but look
random. Two Markov models give the chance of each character after the one
before it, one for random strings and one for ordinary identifiers; a string
whose log-likelihood ratio speaks for "random" is reported too. Both models are
counted from labelled strings of the corpus itself: what the rules find, and
plain words and numbers. As what the rules find is mostly of one form, half of the
first model stands for random strings of any other characters. All of it runs on
built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
#: In order of listing. Runs shorter than the rule's length can't be part of a match.
RULES = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
MIN_ASSIGNED = 6

#: Strings that may be secrets of no fixed form, and the words and numbers they are compared with.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}+"
WORD = r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z_-]{8,}+|[0-9-]{8,}+)(?![A-Za-z0-9+/_=-])"
RANDOM = "random"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
WIDTH = len(ALPHABET) + 1
#: The kind of each character: none of the alphabet, capital, small letter, digit, sign.
KINDS = "?" + "A" * 26 + "a" * 26 + "0" * 10 + "+" * 6
#: Chance of each character after each other in random strings, of which half use one kind only.
EVEN = [(1 / WIDTH + (a == b) / KINDS.count(b)) / 2 for a in KINDS for b in KINDS]
#: Pairs that each character is taken to have had, spread as in EVEN, before any is counted.
PRIOR_PAIRS = 10
#: Labelled strings per class that the models are counted from.
SAMPLE_STRINGS = 20_000
#: Least log-likelihood ratio of a reported string, and least mean for each of its pairs.
#: Short strings have to differ more from words than long ones.
MIN_TOTAL, MIN_RATIO = 10.0, 0.5

SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"


def _spans(text: Column, kind: str, kind_no: int, pattern: str, holds=lambda value: F.lit(True)) -> Column:
    """The matches of a pattern that ``holds`` accepts; offsets count code points, the end is exclusive.

    The text between matches and the matches themselves alternate, so their
    lengths add up to each match's place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"),
                         found.alias("value"))

    def add(done: Column, pair: Column) -> Column:
        start = done.at + F.char_length(pair.gap)
        end = start + F.char_length(pair.value)
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair.value.alias("value"))
        spans = F.when(holds(pair.value), F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))
    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda d: d.spans)).otherwise(none)


def rule_spans(text: Column) -> Column:
    """The spans of the three rules; none for null or empty text."""
    def holds(span: Column) -> Column:
        return (span.kind != "assign") | (
            F.char_length(F.regexp_extract(span.value, ASSIGN, 2)) >= MIN_ASSIGNED)
    return F.concat(*(F.filter(_spans(text, kind, i, pattern), holds)
                      for i, (kind, pattern) in enumerate(RULES.items())))


def _codes(value: Column) -> Column:
    """A string as places of its characters in ALPHABET; 0 for any other."""
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def labelled_strings(found: DataFrame, size: int = SAMPLE_STRINGS) -> DataFrame:
    """(value, is_secret): at most ``size`` strings of each class.

    Strings are dealt to ``size`` places by their hashes and each place keeps the one with the
    smallest. Every task does this for its own strings first, so no task sees those of all
    documents. ``found`` holds doc_id, text and the rules' ``spans``.
    """
    secret = F.transform("spans", lambda s: F.when(
        s.kind == "assign", F.regexp_extract(s.value, ASSIGN, 2)).otherwise(s.value))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))

    def sample(values: Column, is_secret: bool) -> DataFrame:
        each = found.select("doc_id", F.posexplode(values).alias("at", "value")).select(
            F.xxhash64("doc_id", "at", "value").alias("order"), "value")
        return (each.groupBy(F.pmod("order", F.lit(size)).alias("place"))
                .agg(F.min(F.struct("order", "value")).alias("first"))
                .select("first.value", F.lit(is_secret).alias("is_secret")))
    return sample(secret, True).unionByName(sample(words, False))


def log_ratios(strings: DataFrame) -> list[float]:
    """For each pair of characters, log of its chance in secrets over that in ordinary strings.

    Without ordinary strings nothing is known, and every pair speaks against a secret.
    """
    codes = strings.select("is_secret", _codes(F.col("value")).alias("codes"))
    pairs = F.zip_with(F.slice("codes", 1, F.greatest(F.size("codes") - 1, F.lit(0))),
                       F.slice("codes", 2, F.size("codes")), lambda a, b: a * WIDTH + b)
    counted = (codes.select("is_secret", F.explode(pairs).alias("pair"))
               .groupBy("is_secret", "pair").count().collect())  # at most 2 * WIDTH ** 2 rows
    counts = {True: [0] * WIDTH ** 2, False: [0] * WIDTH ** 2}
    for row in counted:
        counts[row.is_secret][row.pair] += row["count"]
    if not any(counts[False]):
        return [-1.0] * WIDTH ** 2

    def chances(n: list[int]) -> list[float]:
        after = [sum(n[i:i + WIDTH]) + PRIOR_PAIRS for i in range(0, WIDTH ** 2, WIDTH)]
        return [(c + PRIOR_PAIRS * even) / after[i // WIDTH] for i, (c, even) in enumerate(zip(n, EVEN))]
    return [math.log((secret + even) / 2) - math.log(ordinary)
            for secret, even, ordinary in zip(chances(counts[True]), EVEN, chances(counts[False]))]


def is_random(value: Column, ratios: list[float]) -> Column:
    """Whether a string's character pairs speak for a random string."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    codes, n_pairs = _codes(value), F.char_length(value) - 1
    pairs = F.zip_with(F.slice(codes, 1, n_pairs), F.slice(codes, 2, n_pairs), lambda a, b: a * WIDTH + b)
    total = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.get(table, p))
    return total >= F.greatest(F.lit(MIN_TOTAL), MIN_RATIO * n_pairs)


def find_secrets(docs: DataFrame, sample_strings: int = SAMPLE_STRINGS) -> DataFrame:
    """doc_id and ``spans``: the rules' spans and random strings outside them, in text order.

    Rows are independent; null and empty texts have no spans.
    """
    ruled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "spans", rule_spans(F.col("text")))
    ratios = log_ratios(labelled_strings(ruled, sample_strings))

    def is_new(span: Column) -> Column:
        return ~F.exists("spans", lambda s: (s.start < span.end) & (span.start < s.end))
    random = F.filter(_spans(F.col("text"), RANDOM, len(RULES), CANDIDATE,
                             lambda value: is_random(value, ratios)), is_new)
    return ruled.select("doc_id", F.array_sort(F.concat("spans", random)).alias("spans"))


def _is(kind: str):
    return lambda span: span.kind == kind


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how often each rule matched, a digest of those spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of_rules = F.filter("spans", lambda s: s.kind != RANDOM)
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}")
          for kind in RULES),
        F.sha2(joined_spans(of_rules), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"))
