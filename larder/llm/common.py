"""What several operators share: the word rule and tables stored between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_root

# A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_shingles(df: DataFrame, text_col: str, out_col: str, words: int = 5) -> DataFrame:
    """Add ``out_col``: hashes of all runs of ``words`` words of a text, sorted, repeats kept. A
    shorter text is one run, one without words has none; null counts as empty."""
    spaces = SPACES.replace("\\", "\\\\")
    following = ", ".join(f"get(__words, i + {k})" for k in range(1, words))
    return (df.withColumn("__words", F.expr(f"filter(split(coalesce(`{text_col}`, ''), '{spaces}'), w -> w != '')"))
            .withColumn(out_col, F.expr(f"""sort_array(transform(
                slice(__words, 1, greatest(size(__words) - {words - 1}, least(size(__words), 1))),
                (w, i) -> xxhash64(w{', ' + following if following else ''})))""")).drop("__words"))
