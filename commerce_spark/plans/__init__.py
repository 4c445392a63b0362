"""Jobs: each function takes (spark, extracts_dir), reads the extracts it needs and
returns its result DataFrame. Jobs that change data publish new table versions to
the shared table store and return what they wrote, read back."""
