"""Quality rules for documents: repetition within a text, and lines that a host repeats.

Menus, notices and other boilerplate stand in many documents of one host.
Lines are normalised and hashed, the distinct documents of the host that hold
each line are counted, and lines that a large enough share of them holds are
removed.  A document of which too little remains is rejected.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curtailwatch.llm.columns import bound, row_of
from curtailwatch.llm.storage import saved

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A text fails at once with fewer than ``least_words`` words, or with more
    than ``most_repeated`` percent of its words in repeated windows.  A line is
    boilerplate when at least a share ``line_share`` of its host's documents
    hold it; ``least_documents`` of them prove that it is repeated at all, which
    matters for small hosts only.  A document is depleted when removing such
    lines leaves less than ``least_left`` of its words.
    """

    least_words: int = 20
    most_repeated: int = 30
    least_documents: int = 5
    line_share: float = 0.005
    least_left: float = 0.2


def _line_key(line: Column, host: Column) -> Column:
    """A hash of host and line, whatever the line's case, digits and white space."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]", "0"), r"[\x20\x09-\x0D]+", " ")
    return F.xxhash64(host, F.trim(plain))


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs at least twice.

    ``hashes`` has the hash of the window that starts at each word.  Sorting
    them with their places brings equal ones together.
    """
    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(found: Column) -> Column:
        same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        return F.transform(found, lambda x, k: F.when(
            same(x, F.get(found, k + 1)) | (F.when(k > 0, same(x, F.get(found, k - 1))).otherwise(False)), x["place"]))

    ordered = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))
    places = F.array_sort(F.filter(bound(ordered, repeated), lambda p: p.isNotNull()))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(places, covered))


def _window_hashes(words: Column) -> Column:
    """The hash of each window of words, none if there are fewer words."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def text_measures(docs: DataFrame, text_col: str, rules: LineRules = LineRules()) -> DataFrame:
    """Replace ``text_col`` by measures of the text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in windows of eight that occur twice or more)
    and ``base_failed``.  A null text counts as empty.
    """
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(*others, text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                        _lines(text).alias("lines"))
    measured = lines.select(
        *others, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        bound(F.col("words"), _window_hashes).alias("hashes"))
    failed = (F.col("n_words") < rules.least_words) | (100 * F.col("n_repeat_words") > rules.most_repeated * F.col("n_words"))
    return (measured.withColumn("n_repeat_words", bound(F.col("hashes"), _repeated_words).cast("long")).drop("hashes")
            .withColumn("base_failed", failed))


def host_texts(docs: DataFrame, text_col: str, host_col: str) -> DataFrame:
    """``(host, copy, lines)``: each different text of a host once, with key and words of its lines.

    ``copy`` is a hash of the text.  Null texts are left out.
    """
    text, host = F.col(text_col), F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    line = lambda x: F.struct(_line_key(x, host).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words"))
    return (docs.filter(text.isNotNull())
            .select(host.alias("host"), F.xxhash64(text).alias("copy"), F.transform(_lines(text), line).alias("lines"))
            .groupBy("host", "copy").agg(F.first("lines").alias("lines")))


def frequent_lines(texts: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``(line)``: keys of the lines that too many of their host's ``texts`` (see ``host_texts``) hold."""
    keyed = texts.select(F.explode(F.array_distinct("lines.line")).alias("line"), "host")
    counts = keyed.groupBy("line").agg(F.count("*").alias("n"), F.first("host").alias("host"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("documents"))
    return (counts.filter(F.col("n") >= rules.least_documents).join(hosts, "host")
            .filter(F.col("n") >= rules.line_share * F.col("documents")).select("line"))


def line_verdicts(docs: DataFrame, carry: list[str], text_col: str = "text", host_col: str = "source",
                  rules: LineRules = LineRules()) -> DataFrame:
    """Measures and verdict of every row of ``docs``, with the row's columns ``carry`` in struct ``doc``.

    Adds to the measures of ``text_measures`` the keys of the row's
    boilerplate lines (``removed``), the words in them (``removed_words``, as
    often as each line stands in the text) and ``kept``: false for texts that
    fail the measures or are depleted.  A null text counts as empty and fails;
    rows without a host form one host.  Repeated rows get equal verdicts.
    """
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    texts = saved(host_texts(docs, text_col, host_col), "host_texts")
    frequent = saved(frequent_lines(texts, rules), "frequent_lines")
    found = (texts.select("host", "copy", F.explode("lines").alias("x")).select("host", "copy", "x.*")
             .join(frequent, "line")
             .groupBy("host", "copy").agg(F.collect_set("line").alias("removed"), F.sum("words").alias("removed_words")))
    rows = docs.select(row_of(carry).alias("doc"), host.alias("host"), F.xxhash64(text_col).alias("copy"),
                       F.col(text_col).alias("measured"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    # One condition on both sides of the join: the text is not measured again to filter by it.
    kept = F.when(F.col("base_failed"), False).otherwise(left >= rules.least_left * F.col("n_words"))
    return (text_measures(rows, "measured", rules).join(found, ["host", "copy"], "left")
            .withColumn("kept", kept).drop("host", "copy"))


def without_lines(text: Column, host: Column, removed: Column) -> Column:
    """``text`` without the lines whose keys are in ``removed``."""
    host = F.coalesce(host.cast("string"), F.lit(""))
    rest = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(removed, _line_key(line, host)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(rest, "\n"))
