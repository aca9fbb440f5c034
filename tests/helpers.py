"""Row builders shared by the tests."""

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from ledgerline.schemas import Entity


def ts(text: str) -> datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS'."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def d(text: str) -> date:
    return date.fromisoformat(text)


def frame(spark: SparkSession, ent: Entity, rows: list[dict]):
    """A DataFrame of ``ent`` rows; unspecified columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in ent.columns) for r in rows], ent.schema)


def plain(rows) -> list[tuple]:
    out = []
    for r in rows:
        values = []
        for v in r:
            if isinstance(v, datetime) and v.tzinfo is not None:
                v = v.astimezone(timezone.utc).replace(tzinfo=None)
            values.append(v)
        out.append(tuple(values))
    return out
