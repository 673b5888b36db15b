"""Reading landed documents.

A landed table holds one row per fetched document: ``payload_id``, optional
``unit`` (the team, league or draft group asked for), ``fetched_at`` and the
unparsed ``body`` (JSON) or ``html`` text.  Parsing happens on the executors
with ``from_json`` and an explicit schema; nothing is collected.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.runtime import stored

# Reasons for a document that cannot be used.
MISSING = "missing"
UNPARSEABLE = "unparseable"
EMPTY = "empty"


class Archive:
    """The landed tables of one archive folder, read lazily by name.

    ``layout`` maps a table name to its path; the default expects one Parquet
    file or folder per table, ``<root>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]


def is_json_array(text: Column) -> Column:
    """True for text that is one complete JSON array with nothing after it.

    Wrapped as the value of an object, such text gives an object with that one key.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return text.rlike(r"^\s*\[") & text.rlike(r"\]\s*$") & F.coalesce(keys == F.array(F.lit("a")), F.lit(False))


def _objects_of(text: Column, schema: str) -> Column:
    """The objects of a JSON array that also holds other elements, which ``from_json`` rejects as a whole."""
    element = schema.strip().removeprefix("array<").removesuffix(">")
    parsed = F.transform(F.from_json(text, "array<string>"), lambda e: F.when(e.rlike(r"^\s*\{"), F.from_json(e, element)))
    return F.filter(parsed, lambda e: e.isNotNull())


def parse_json(docs: DataFrame, schema: str, body: str = "body", out: str = "doc", array: bool = False) -> DataFrame:
    """Add ``out``: the parsed document, NULL when the text is NULL or not valid JSON.

    With ``array=True`` the document must be a complete JSON array; elements
    that are not objects are passed over.  Otherwise the document must be a complete
    JSON object: ``from_json`` keeps the fields it read before a truncation,
    so the object is also checked with ``json_object_keys``, which is NULL
    unless the whole object is well formed.  A mistyped nested field parses
    to NULL while its siblings survive.
    """
    text = F.col(body)
    parsed = F.from_json(text, schema)
    if array:
        parsed = F.when(is_json_array(text), F.coalesce(parsed, _objects_of(text, schema)))
    else:
        parsed = F.when(F.json_object_keys(text).isNotNull(), parsed)
    return parse_once(docs.withColumn(out, parsed), out)


def parse_once(df: DataFrame, col: str) -> DataFrame:
    """Keep Catalyst from re-running the expression behind ``col``.

    Filters on a projected column are pushed below the projection by
    substituting its expression, so every later ``doc IS NOT NULL`` or
    ``size(doc.x) > 0`` would parse the document again.  Passing the column
    through a one-element generator makes it an attribute that predicates
    cannot be pushed past, so each document is parsed exactly once.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c != col]
    return df.select(*rest, F.inline_outer(F.array(F.struct(F.col(col).alias(col)))))


def parse_status(body: str = "body", parsed: str = "doc") -> Column:
    """``missing`` for a NULL body, ``unparseable`` when parsing failed, else NULL."""
    return F.when(F.col(body).isNull(), F.lit(MISSING)).when(F.col(parsed).isNull(), F.lit(UNPARSEABLE))


def distinct_payloads(docs: DataFrame, key: str = "payload_id") -> DataFrame:
    """One row per payload id; landed copies of a document are identical.

    For a table read from files, only the small key columns are shuffled:
    each row is located by its file and row index, and the extra copies of
    repeated ids are found on those keys alone.  Their locations are written to
    the run's shared folder first, so Spark knows how few they are when it plans
    the anti-join: it sends them to the documents instead of shuffling the
    bodies.  Other inputs fall back to ``dropDuplicates``.
    """
    try:
        located = docs.select(
            F.col(key), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
        )
    except AnalysisException:
        return docs.dropDuplicates([key])
    first = located.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct("_file", "_row")).alias("_keep")
    ).where(F.col("_copies") > 1)
    extra = (
        located.join(first, key)
        .where(F.struct("_file", "_row") != F.col("_keep"))
        .select("_file", "_row")
    )
    extra = stored(extra, "extra-copies")
    marked = docs.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    return marked.join(extra, ["_file", "_row"], "left_anti").drop("_file", "_row")
