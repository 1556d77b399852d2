"""The study store: Parquet tables updated atomically through versioned commits."""
