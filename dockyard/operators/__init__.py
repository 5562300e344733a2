"""DataFrame -> DataFrame operators of the shipment pipeline."""
