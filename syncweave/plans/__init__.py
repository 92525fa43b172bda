"""Jobs over a folder of stored tables: each takes ``(spark, root)`` and
returns its result DataFrame, writing any tables it publishes below the
session's shared folder."""
