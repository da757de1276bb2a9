"""Parse landed ``;``-delimited CSV files that arrive as a table of lines.

Input: one row per physical line, ``file_name, landed_at, line_no, line``. A *landing*
is one ``(file_name, landed_at)``: a file that lands twice is two landings. Rows equal in
``file_name, landed_at, line_no`` are copies of one line.

CSV rules: the first line is the header; ``;`` separates fields; a field that begins with
``"`` may hold ``;`` and line feeds, and ``""`` inside it is one quote. A quote anywhere else
in a field is ordinary text, such as the inches in ``12" pan``. A byte-order mark
before the header and a carriage return ending a line are not data. Blank lines are no
record. An empty field, quoted or not, is null; other values are kept exactly.

How records are found at scale
------------------------------
A line starts a new record unless a quoted field is still open before it. Read on its own, a
line says where it ends for either case: it keeps that state, flips it, or fixes it. The state
before a line is thus what the last fixing line left, changed by the flips after it. It is
found in two levels so that no task ever holds a whole file, however large or skewed:

1. lines are grouped in fixed-size chunks of ``line_no`` and each chunk finds the states within
   it, for both possible incoming states, with a window over its own lines;
2. a small per-chunk table carries where each chunk ends and the last line that would start a
   record, again for both incoming states; a window over chunks turns these into the state and
   the open record entering every chunk;
3. joined back, every line knows whether it starts a record and which line its record
   starts on. A line followed by another record start is a whole record and is used as
   is; only the lines of multi-line records (and the last line of each chunk) are
   gathered per record with one more shuffle. Records are split into fields with
   JVM-side regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

LANDING = ("file_name", "landed_at")

# The 14 columns of a listing record, in file order.
LISTING_COLUMNS = (
    "id",
    "shape",
    "name",
    "host_name",
    "neighbourhood_group",
    "neighbourhood",
    "room_type",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
)

# Lines per chunk of the two-level prefix computation.
CHUNK_LINES = 1 << 16

# The text of a quoted field up to its closing quote, any text after that, and a whole field.
_QUOTED = '[^"]*+(?:""[^"]*+)*+'
_REST = "[^;]*+"
_FIELD = f'(?:"{_QUOTED}"{_REST}|(?!"){_REST})'
# A line that ends outside quotes, when it starts outside or inside them.
_CLOSED_FROM_OUTSIDE = f"^{_FIELD}(?:;{_FIELD})*+\\z"
_CLOSED_FROM_INSIDE = f'^{_QUOTED}"{_REST}(?:;{_FIELD})*+\\z'
# A field of a record after its separator; a quote left open runs to the end of the record.
_NEXT_FIELD = f';("{_QUOTED}(?:"{_REST}|\\z)|(?!"){_REST})'


def file_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of the text files at one ``path`` or several, in the form of landed lines.

    Large files are read in blocks by many tasks. A line's number is the place of its block in the
    file plus its own place within the block, which keeps lines in order and the header at 0.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(
        # Named as in ``DataFrame.inputFiles``, which writes some paths differently than ``_metadata``.
        F.input_file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("file_name", "landed_at", "block").orderBy("place")
    return lines.select(*LANDING, (F.col("block") + F.row_number().over(in_block) - 1).alias("line_no"), "line")


def _raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(_NEXT_FIELD), 1)


def split_fields(record: Column) -> Column:
    """Split one record's text into its fields: quotes removed, ``""`` read as ``"``,
    empty fields null."""

    def unquote(field: Column) -> Column:
        parts = f'(?s)^"({_QUOTED})(?:"(.*))?\\z'
        inner = F.replace(F.regexp_extract(field, parts, 1), F.lit('""'), F.lit('"'))
        value = F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, parts, 2))).otherwise(field)
        return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)

    return F.transform(_raw_fields(record), unquote)


def count_fields(record: Column) -> Column:
    """Number of fields of a record, separators inside quotes not counted."""
    return F.size(_raw_fields(record))


def _with_states(rows: DataFrame, upto: WindowSpec, before: WindowSpec) -> DataFrame:
    """Add whether a quote is open before each row: ``if_closed`` and ``if_open`` (0 or 1), for
    either state before the first row.

    Column ``from_closed`` of ``rows`` tells whether one is open after the row if none was before
    it, and ``from_open`` if one was.
    """
    flip = (F.col("from_closed") > F.col("from_open")).cast("int")
    fixes = F.col("from_closed") == F.col("from_open")
    flips = F.coalesce(F.sum(flip).over(before), F.lit(0))
    # A fixed state is kept with the flips up to its row taken out, so that all flips can be added.
    rows = rows.withColumn("fixed", F.when(fixes, F.col("from_closed") + F.sum(flip).over(upto)))
    last = F.last("fixed", ignorenulls=True).over(before)
    return rows.withColumn("if_closed", (F.coalesce(last, F.lit(0)) + flips) % 2).withColumn(
        "if_open", (F.coalesce(last, F.lit(1)) + flips) % 2
    )


def landing_records(lines: DataFrame) -> DataFrame:
    """Turn landed lines into records.

    Returns one row per record of every landing, header included:
    ``file_name, landed_at, line_no`` (the record's first line), ``is_header``,
    ``raw`` (the record's text as in the file: inner line feeds kept, its final carriage
    return dropped) and ``text`` (the same with each line's carriage return and the
    header's byte-order mark removed, which is what fields are read from).
    """
    lines = lines.select(*LANDING, "line_no", "line")
    chunk = Window.partitionBy(*LANDING, "chunk").orderBy("line_no")
    before = chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = chunk.rowsBetween(Window.unboundedPreceding, 0)

    clean = F.regexp_replace("line", "\r\\z", "")
    clean = F.when(F.col("line_no") == 0, F.regexp_replace(clean, "^\\x{FEFF}", "")).otherwise(clean)
    staged = (
        lines.withColumn("chunk", F.floor(F.col("line_no") / F.lit(CHUNK_LINES)))
        # Stated here so that both branches below scan with the same filters (the join on
        # the chunk would otherwise add it to one branch only) and share one shuffle.
        .where(F.col("chunk").isNotNull() & F.col("file_name").isNotNull() & F.col("landed_at").isNotNull())
        .withColumn("text", clean)
        # A null line changes nothing.
        .withColumn("from_closed", F.coalesce((~F.col("text").rlike(_CLOSED_FROM_OUTSIDE)).cast("int"), F.lit(0)))
        .withColumn("from_open", F.coalesce((~F.col("text").rlike(_CLOSED_FROM_INSIDE)).cast("int"), F.lit(1)))
        .withColumn("copy", F.coalesce(F.lag("line_no").over(chunk) == F.col("line_no"), F.lit(False)))
        .where(~F.col("copy"))
    )
    staged = _with_states(staged, upto, before)

    def after(state: str) -> Column:
        return F.when(F.col(state) == 0, F.col("from_closed")).otherwise(F.col("from_open"))

    # One row per chunk, aggregated where the window left the lines (no new exchange). It
    # reads the same columns as the line branch below (hence ``chars``), so Spark plans one
    # shuffle of the lines and reuses it for both.
    per_chunk = staged.groupBy(*LANDING, "chunk").agg(
        F.max_by(after("if_closed"), "line_no").alias("from_closed"),
        F.max_by(after("if_open"), "line_no").alias("from_open"),
        F.max(F.when(F.col("if_closed") == 0, F.col("line_no"))).alias("last_start_closed"),
        F.max(F.when(F.col("if_open") == 0, F.col("line_no"))).alias("last_start_open"),
        F.max(F.length("line") + F.length("text")).alias("chars"),
    ).where(F.col("chars") >= 0)
    chunks = Window.partitionBy(*LANDING).orderBy("chunk")
    earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
    # A file begins outside quotes.
    last_start = F.when(F.col("if_closed") == 0, F.col("last_start_closed")).otherwise(F.col("last_start_open"))
    per_chunk = (
        _with_states(per_chunk, chunks.rowsBetween(Window.unboundedPreceding, 0), earlier)
        .withColumn("last_start", last_start)
        .withColumn("open_start", F.max("last_start").over(earlier))
        .select(*LANDING, "chunk", F.col("if_closed").alias("entered_open"), "open_start")
    )

    is_start = F.when(F.col("entered_open") == 0, F.col("if_closed")).otherwise(F.col("if_open")) == 0
    located = (
        staged.join(per_chunk, [*LANDING, "chunk"])
        .withColumn("is_start", is_start)
        .withColumn(
            "record_line",
            F.coalesce(F.max(F.when(F.col("is_start"), F.col("line_no"))).over(upto), F.col("open_start"), F.lit(0)),
        )
        .withColumn("next_starts", F.lead("is_start").over(chunk))
    )

    # A line that starts a record and is followed, in the same chunk, by another record
    # start is a whole record: most records, which therefore skip the gathering shuffle.
    alone = F.col("is_start") & F.coalesce(F.col("next_starts"), F.lit(False))
    single = located.where(alone).select(
        *LANDING, F.col("line_no").alias("record_line"), F.array(F.struct("line_no", "text", "line")).alias("parts")
    )
    parts = F.sort_array(F.collect_list(F.struct("line_no", "text", "line")))
    gathered = located.where(~alone).groupBy(*LANDING, "record_line").agg(parts.alias("parts"))
    records = single.unionByName(gathered)
    raw = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    return records.select(
        *LANDING,
        F.col("record_line").alias("line_no"),
        (F.col("record_line") == 0).alias("is_header"),
        F.regexp_replace(raw, "\r\\z", "").alias("raw"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"),
    ).where(F.col("text") != F.lit(""))


def parse_records(records: DataFrame, columns: tuple[str, ...] = LISTING_COLUMNS) -> DataFrame:
    """Split data records (not the header) into named string columns.

    Keeps ``file_name, landed_at, line_no, raw`` and adds ``field_count``. A record with
    fewer fields than ``columns`` has nulls for the rest; extra fields are dropped.
    """
    fields = split_fields(F.col("text"))
    data = records.where(~F.col("is_header")).withColumn("fields", fields)
    return data.select(
        *[F.try_element_at("fields", F.lit(i + 1)).alias(c) for i, c in enumerate(columns)],
        *LANDING,
        "line_no",
        "raw",
        F.size("fields").alias("field_count"),
    )


def scan_landings(lines: DataFrame, columns: tuple[str, ...] = LISTING_COLUMNS) -> DataFrame:
    """Every record of every landing as string columns plus ``file_name, landed_at``."""
    parsed = parse_records(landing_records(lines), columns)
    return parsed.select(*columns, *LANDING)
