"""Layered table storage: ``<root>/<layer>/<table>`` as Parquet.

Layers follow the warehouse: ``raw`` copies of the inputs, ``mart`` for the
star schema, ``ml`` for model inputs, ``stream`` for stream state and dead
letters, ``models`` for fitted models and their registry.

A stored table has two copies and a log of commits.  A rebuild writes the copy that
is not in use and then appends one commit that names it, so readers never see a
table half written, and no more than the last two versions take up space.  A
running reader keeps its files until the second rebuild after it started.  One
job at a time may write a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COPIES = ("copy_a", "copy_b")


def table_location(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_if_written(spark: SparkSession, path: str, schema: str | None = None, source: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.format(source).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_commit(spark: SparkSession, location: str) -> tuple[int, str]:
    """Number and content of the latest commit at ``location``; 0 and an empty text before the first."""
    commits = read_if_written(spark, f"{location}/commits", "number long, content string", "json")
    latest = None if commits is None else commits.agg(F.max(F.struct("number", "content")).alias("c")).first()["c"]
    return (0, "") if latest is None else (latest["number"], latest["content"])


def commit(spark: SparkSession, location: str, number: int, content: str) -> None:
    """Append a commit: one small file, which appears whole or not at all."""
    (spark.range(1).select(F.lit(number).alias("number"), F.lit(content).alias("content"))
     .coalesce(1).write.mode("append").json(f"{location}/commits"))


def _copy_in_use(spark: SparkSession, location: str) -> tuple[int, str]:
    """Number of the latest commit and the copy that it names."""
    number, content = last_commit(spark, location)
    return number, content.split(" ")[0]


def refresh_table(df: DataFrame, root: str, layer: str, name: str, note: str = "") -> DataFrame:
    """Replace a table whole and return its new version.

    ``df`` may be made from the version in use.  If the write fails, that version
    stays.  A ``note`` is kept with the commit; ``is_noted`` finds it.
    """
    spark, location = df.sparkSession, table_location(root, layer, name)
    number, used = _copy_in_use(spark, location)
    copy = COPIES[used == COPIES[0]]
    df.write.mode("overwrite").parquet(f"{location}/{copy}")
    commit(spark, location, number + 1, f"{copy} {note}".strip())
    return spark.read.parquet(f"{location}/{copy}")


def is_noted(spark: SparkSession, root: str, layer: str, name: str, note: str) -> bool:
    """Whether any version of the table was committed with this note."""
    commits = read_if_written(spark, f"{table_location(root, layer, name)}/commits", "content string", "json")
    return commits is not None and not commits.where(F.substring_index("content", " ", -1) == note).isEmpty()


def stored_or_none(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame | None:
    """The latest complete version of a table, or None before the first."""
    location = table_location(root, layer, name)
    used = _copy_in_use(spark, location)[1]
    return spark.read.parquet(f"{location}/{used}") if used else None


def read_stored(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The latest complete version of a table."""
    table = stored_or_none(spark, root, layer, name)
    if table is None:
        raise FileNotFoundError(f"no complete version of {table_location(root, layer, name)}")
    return table


def empty_previous(spark: SparkSession, root: str, layer: str, name: str) -> None:
    """Leave no rows in the copy that is not in use, for data that must not be kept."""
    location = table_location(root, layer, name)
    used = _copy_in_use(spark, location)[1]
    spare = f"{location}/{COPIES[used == COPIES[0]]}"
    spark.read.parquet(f"{location}/{used}").limit(0).write.mode("overwrite").parquet(spare)


def load_raw_csv(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Read the six order-history CSV exports with declared types.

    Header rows are skipped and columns bound by position; an empty field is
    NULL, ``""`` is empty text, a doubled quote inside a quoted field is a quote,
    and a row that does not fit its types fails the read (``FAILFAST``).  Names in
    the catalogue files may hold line breaks; the order files have none, so large
    ones are split over tasks.
    """
    from ordertide.sources.tables import SCHEMAS
    files = {"aisles": "aisles.csv", "departments": "departments.csv",
             "products": "products.csv", "shop_orders": "orders.csv",
             "order_lines_prior": "order_products__prior.csv",
             "order_lines_train": "order_products__train.csv"}
    # With the default nullValue, "" would be NULL too; U+FFFF never stands in text.
    return {name: spark.read.schema(SCHEMAS[name])
            .csv(f"{csv_dir.rstrip('/')}/{file}", header=True, escape='"', mode="FAILFAST", nullValue="\uffff",
                 multiLine=name in ("aisles", "departments", "products"))
            for name, file in files.items()}
