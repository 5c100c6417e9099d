"""Removing passages that repeat across documents, by windows of three consecutive lines.

Texts are cut into lines at line feeds and, as repeated passages often start or end within a long
line, at the ends of sentences and clauses too.  Every run of three lines that holds enough words is
hashed; closing braces, blank lines and the like repeat everywhere and are left alone.  A window that
occurs more than once in the corpus stays where it comes first, by doc_id and line, and the lines that
its later occurrences cover are removed.  Windows overlap, so a long repeated passage goes whole,
however it is placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.common import join_rows, may_be_among, read_table, settle

WINDOW = 3  # lines
LEAST_WORDS = 10  # in a window

# A clause ends at a mark, or before a conjunction, if a stretch without marks comes before it.  So
# cuts depend on the nearest characters only and fall alike in every copy of a passage, and windows
# are not made of a few short words.  The checks of one character come first, as most places fail them.
STRETCH = r"[^.,;:!?\n]"
LINE_ENDS = (
    r"(?<=[ \n])(?:(?<=\n)"
    rf"|(?<=[.,;:!?] )(?<={STRETCH}{{12}}[.,;:!?] )"
    rf"|(?=(?:and|or|but|that|which|who|when|while|because|if) )(?<={STRETCH}{{30}} ))"
)

# A line without such places is cut again after every ten words, if it has more characters than this.
LONG_LINE = 100
TEN_WORDS = r"(?s)(?:[^ ]* ){10}|.+"


def cut(text: str = "text") -> Column:
    """Lines of a text, each with the line feed or blank that ends it."""
    again = lambda line: F.when(F.length(line) > LONG_LINE, F.regexp_extract_all(line, F.lit(TEN_WORDS), F.lit(0))).otherwise(F.array(line))
    return F.flatten(F.transform(F.split(text, LINE_ENDS), again))


def repeated_spans(docs: DataFrame, window: int = WINDOW, least_words: int = LEAST_WORDS) -> DataFrame:
    """Merged line spans (start, end) that later occurrences of windows cover, as ``spans`` by doc_id and text_hash.

    A window counts if it has ``least_words`` or more runs of letters and digits.
    """
    bare = lambda line: F.trim(F.when(line.endswith("\n"), F.left(line, F.length(line) - 1)).otherwise(line))
    described = lambda line: F.struct(F.xxhash64(bare(line)).alias("h"), F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+")).alias("words"))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(cut(), described).alias("lines"))
    run = lambda i, field: [F.get("lines", i + k)[field] for k in range(window)]
    words = lambda i: sum(run(i, "words"), F.lit(0))
    # A window that runs past the last line has null words.  No filter on "lines" here: it would cut each text twice.
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size("lines") - window, F.lit(0))), lambda i: words(i) >= least_words)
    # Stored as three arrays of numbers per text, which take less room than a row per window.
    by_text = settle(rows.withColumn("line", starts).select(
        "doc_id", "text_hash", "line",
        F.transform("line", lambda i: F.xxhash64(*run(i, "h"))).alias("h"), F.transform("line", lambda i: F.hash(*run(i, "h"))).alias("h2"),
    ))
    windows = by_text.select("doc_id", "text_hash", F.inline(F.arrays_zip("line", "h", "h2")))
    # Most windows occur once.  Counting takes only their hashes; places are compared for the others.
    often = windows.groupBy("h", "h2").count().where("count > 1")
    repeated = settle(windows.join(often, ["h", "h2"], "left_semi"))
    first = repeated.groupBy("h", "h2").agg(F.min(F.struct("doc_id", "text_hash", "line")).alias("first"))
    later = repeated.join(first, ["h", "h2"]).where(F.struct("doc_id", "text_hash", "line") > F.col("first")).select("doc_id", "text_hash", "line").distinct()

    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("line")
    apart = F.coalesce(F.col("line") > F.lag("line").over(in_order) + window, F.lit(True))
    spans = later.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
    spans = spans.groupBy("doc_id", "text_hash", "span").agg(F.min("line").alias("start"), (F.max("line") + window).alias("end"))
    return spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (doc_id, text and any others) without later copies of ``window``-line passages of ``least_words`` or more.

    Lines are compared without the blanks around them.  A text of fewer lines, an empty one and a
    null one stay as they are.  Equal rows are one document and lose the same lines; rows with a null
    doc_id come first, by the hash of their text.  Where a passage
    goes, a line feed stays between what is left if there was one on either side of the passage.
    Adds n_lines and n_removed.
    """
    spans = settle(repeated_spans(docs, window, least_words).withColumnsRenamed({"spans": "_spans", "text_hash": "_text_hash"}))
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(cut()))
    touched = may_be_among(spans, "_text_hash")
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))

    def before(k):
        """Text between span k - 1 and span k, ended as the lines around span k require."""
        start = F.when(k > 0, F.get("_spans", k - 1).end).otherwise(0)
        end = F.coalesce(F.get("_spans", k).start, F.size("_lines"))
        left = F.array_join(F.slice("_lines", start + 1, F.greatest(end - start, F.lit(0))), "")
        behind = F.get("_spans", k).end
        bare = F.regexp_replace(left, r"[ \n]\z", "")
        feed = F.get("_lines", behind - 1).endswith("\n") & ~left.endswith("\n")
        return F.when(behind.isNull() | (left == ""), left).when(behind == F.size("_lines"), bare).when(feed, F.concat(bare, F.lit("\n"))).otherwise(left)

    hit = F.col("_spans").isNotNull() & F.col("text").isNotNull()
    left = F.array_join(F.transform(F.sequence(F.lit(0), F.size("_spans")), before), "")
    gone = F.aggregate("_spans", F.lit(0), lambda n, x: n + x.end - x.start)
    changed = join_rows(hashed.where(touched), spans, ["doc_id", "_text_hash"], "left").withColumn("_lines", cut())
    changed = changed.withColumn("_left", F.when(hit, left)).withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")),
        "n_removed": F.when(hit, gone).otherwise(0),
        "text": F.when(hit, F.col("_left")).otherwise(F.col("text")),
    }).drop("_spans", "_lines", "_left", "_text_hash")
    rest = hashed.where(~touched).withColumns({"n_lines": count, "n_removed": F.lit(0)}).drop("_text_hash")
    return rest.unionByName(changed)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of three-line passages."""
    return drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
