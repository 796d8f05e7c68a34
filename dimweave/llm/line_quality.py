"""Line-first quality rules: clean each text line by line, then judge what is left.

Spark SQL functions only, and no shuffle: every rule looks at one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.common import read_table, texts

BLANKS = r"[\x20\x09-\x0D]+"
# Characters of markup, prices and menus that prose rarely holds.
SYMBOLS = "[#*$%&|<>]"
# A word that ends a sentence, also before closing quotes and brackets.
SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*(?=[\x20\x09-\x0D]|$)"""
# Menus: items set apart by bars or arrows.
NAVIGATION = r"[|›»>•·](?!\S)(?<!\S.)"
# Runs of marks that decorate words or shout.
MARK_RUN = r"[#*$%&!?]{2,}"
# Notices that sites put around their texts.
BOILERPLATE = ("lorem ipsum", "enable javascript", "javascript is disabled", "javascript is required", "we use cookies",
               "cookie policy", "privacy policy", "terms of use", "terms of service", "sign up for our newsletter")


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: sentences end, and no menu, mark runs or site notice.

    One bar or run of marks is fine, and more are if 60 characters go with each.
    """
    def rare(pattern: str) -> Column:
        found = F.regexp_count(line, F.lit(pattern))
        return (found <= 1) | (found * 60 <= F.length(line))

    notice = F.lit(False)
    for phrase in BOILERPLATE:
        notice = notice | F.contains(F.lower(line), F.lit(phrase))
    return line.rlike(SENTENCE_END) & rare(NAVIGATION) & rare(MARK_RUN) & ~notice


def quality_rules(docs: DataFrame, max_lost: float = 0.2, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Word and line statistics of every text, its cleaned text, and whether to keep it.

    Lines that fail a rule are removed; a text that loses more than ``max_lost``
    of its words with them is rejected, as is one with under 50 words or with more
    than half of its words in three-word runs that stand in it twice or more
    (``base_failed``).  Null and empty texts have no words and fail.  Repeated
    rows and null ids stay as they are.
    """
    has_word = r"[^\x20\x09-\x0D]"
    parts = (texts(docs, id_col, text_col)
             .withColumn("words", F.array_remove(F.split("text", BLANKS), ""))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(has_word)))
             .withColumn("n_words", F.size("words").cast("long")))
    # Three-word runs by place.  Texts whose runs all hash apart have no repeated one and skip the sort.
    starts = "CASE WHEN n_words < 3 THEN array() ELSE sequence(2, int(n_words) - 1) END"
    runs = (parts.withColumn("good_lines", F.filter("lines", line_passes))
            .withColumn("hashes", F.expr(f"transform({starts}, i -> xxhash64(words[i - 2], words[i - 1], words[i]))")))
    ordered = runs.withColumn("ordered", F.expr(f"""CASE WHEN size(array_distinct(hashes)) < size(hashes)
        THEN sort_array(transform({starts}, i -> named_struct(
            'run', concat_ws(' ', words[i - 2], words[i - 1], words[i]), 'at', i - 2))) ELSE array() END"""))
    repeated = ordered.withColumn("repeated", F.expr("""sort_array(transform(
        filter(ordered, (x, k) -> (k > 0 AND x.run = ordered[greatest(k - 1, 0)].run)
            OR (k < size(ordered) - 1 AND x.run = ordered[least(k + 1, size(ordered) - 1)].run)), x -> x.at))"""))
    measured = repeated.select(
        "doc_id", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Each run covers three words, or those up to the next one.
        F.expr("""aggregate(repeated, named_struct('last', -3, 'covered', 0L), (a, at) ->
            named_struct('last', at, 'covered', a.covered + least(3, at - a.last)), a -> a.covered)""")
        .alias("n_repeat_words"),
        F.array_join("good_lines", "\n").alias("cleaned_text"))
    good_words = F.size(F.array_remove(F.split("cleaned_text", BLANKS), ""))
    return measured.withColumn(
        "lost", F.when(F.col("n_words") > 0, 1 - good_words / F.col("n_words")).otherwise(0.0)).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the line rules keep it."""
    return quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
