"""Line sources: text folders on storage, or file rows that carry their whole text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge.functions.text import file_lines
from kvforge.session import default_parallelism


# Files up to this size are read whole: Spark's text source takes far longer to open a file than to read so much.
WHOLE_FILE_BYTES = 1 << 20
# Endings of names that are never compressed. Other files go through the text source, which unpacks them.
PLAIN_NAME = r"(?i)\.(txt|csv|tsv)$"
# A byte order mark, and every other byte, as ISO-8859-1 shows it: one character a byte, so none is lost.
BYTES = "ISO-8859-1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf".decode(BYTES)
# Spark reads about 30 small files a task; so many of these tasks become one.
TASKS_IN_ONE = 16


def read_lines(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """One row ``line`` per line of every file under the given folders (subfolders too).

    Lines end at LF, CR and CRLF; no line starts after a final line ending, and an empty file
    has none. Small plain files are read whole, many in a task; Spark's text source reads the
    others, splits large files across tasks and unpacks compressed ones. Several folders are
    read as one input. Like every Spark file source it skips names starting with ``_`` or ``.``.
    """
    paths = [folders] if isinstance(folders, str) else list(folders)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    whole = (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES) & F.col("_metadata.file_name").rlike(PLAIN_NAME)
    # Spark applies these conditions to the list of files, so counting partitions opens none.
    small = files.where(whole).select("content")
    tasks = small.rdd.getNumPartitions()
    if tasks and not files.where(~whole).rdd.getNumPartitions():
        return _lines_of_bytes(small, tasks)
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    if not tasks:
        return lines.withColumnRenamed("value", "line")
    return lines.where(~whole).select(F.col("value").alias("line")).union(_lines_of_bytes(small, tasks))


def _lines_of_bytes(files: DataFrame, tasks: int) -> DataFrame:
    """The lines of whole files, byte for byte but for a byte order mark, from fewer tasks where there are many."""
    enough = 3 * default_parallelism(files.sparkSession)
    if tasks > enough:
        files = files.coalesce(max(enough, tasks // TASKS_IN_ONE))
    text = F.decode("content", BYTES)
    text = F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 4, WHOLE_FILE_BYTES)).otherwise(text)
    lines = files.select(text.alias("text")).select(F.explode(file_lines("text")).alias("line"))
    return lines.select(F.encode("line", BYTES).cast("string").alias("line"))


def lines_of_files(
    files: DataFrame,
    content: str = "content",
    keep: Sequence[str] = ("file_id",),
    line_number: str | None = None,
) -> DataFrame:
    """One row per line of each file row, keeping the ``keep`` columns.

    ``line_number`` (0-based), when given, names a column with the line's position in its
    file. NULL text gives no rows.
    """
    cols = [F.col(c) for c in keep]
    if line_number:
        return files.select(*cols, F.posexplode(file_lines(content)).alias(line_number, "line"))
    return files.select(*cols, F.explode(file_lines(content)).alias("line"))
