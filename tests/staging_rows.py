"""Made-up staging rows for tests."""

import datetime as dt

from starmart.schemas import RAW_COLUMNS, STAGING_SCHEMA


def staging_frame(spark, rows, source_file="MOCK_DATA (1).csv",
                  loaded_at=dt.datetime(2021, 3, 1, 12, 0, 0)):
    """Staging rows from dicts of raw text; columns not given are NULL."""
    data = []
    for r in rows:
        values = [r.get(c) for c in RAW_COLUMNS]
        values.append(r.get("source_file", source_file))
        values.append(r.get("loaded_at", loaded_at))
        data.append(tuple(values))
    return spark.createDataFrame(data, STAGING_SCHEMA)
