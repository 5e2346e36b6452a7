"""Feed contracts and readers: declared schemas, Parquet and CSV feeds, conforming, profiles."""
