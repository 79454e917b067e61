"""Line-first cleaning of texts, in built-in functions only.

Every line is judged alone: lines of symbols, shouted lines, navigation bars, menu entries without
punctuation, repeated lines and boilerplate notices fail. Failed lines are taken out, and a text
that loses too much of itself that way is rejected. Base rules on the number of words and on
repeated word windows reject a text whatever its lines look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.native import let

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Notices that sites put around a text, matched in lower case at a word's start.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|cookie policy|accept (all )?cookies|privacy policy|terms of (use|service)"
    r"|subscribe to our|sign up for our|click here to|share on (facebook|twitter)|enable javascript)"
)


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    spaced = F.trim(F.translate(text, SPACES[1:], " " * (len(SPACES) - 1)))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " +"))


def repeated_words(words: Column) -> Column:
    """Words inside any window of eight words that occurs more than once in the text."""
    def covered(windows: Column) -> Column:
        # windows: (hash, position), sorted, so that equal ones are neighbours
        twins = F.filter(windows, lambda x, i: (F.coalesce(F.get(windows, i - 1)["h"] == x["h"], F.lit(False)))
                         | F.coalesce(F.get(windows, i + 1)["h"] == x["h"], F.lit(False)))
        return let(F.sort_array(F.transform(twins, lambda x: x["p"])), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda a, x: a + x))

    def by_hash(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("p")))), covered)))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), by_hash))


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def line_fails(line: Column, max_symbols: float) -> Column:
    """Whether a line (with a word in it) is noise: mostly symbols, shouted, navigation, a stutter
    (one word four times running), a menu entry (at most three words, no punctuation at all) or a
    notice."""
    size = F.length(line)
    return (
        (count_of(line, SYMBOLS) > max_symbols * size)
        | ((size >= 20) & (line == F.upper(line)) & (line != F.lower(line)))
        | line.rlike(r"( [|»>•·] .*){3}")
        | line.rlike(r"(?:^| )(\S+)(?: \1){3}(?: |$)")
        | ~line.rlike(r"[.!?:;,…。！？\"”»)]|\S\s+\S+\s+\S+\s+\S")
        | line.rlike(BOILERPLATE)
    )


def judge(text: Column, min_words: int = 20, max_repeated_pct: int = 30, max_symbols: float = 0.05,
          min_kept: float = 0.5) -> Column:
    """A struct of the text's counts, its cleaned text and the verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    clean_text (the lines that pass, in order, with blank lines kept between them). A text is kept
    if the base rules pass and its passing lines hold at least `min_kept` of its words' characters.
    A null or empty text has no words and fails the base rules.
    """
    text = F.coalesce(text, F.lit(""))

    def blank(line: Column) -> Column:
        return ~line.rlike(r"[^ \t\n\x0B\f\r]")

    def first_ones(lines: Column) -> Column:
        """The lines in order, each repeated one only where it first stands; all blank ones."""
        def pick(ordered: Column) -> Column:
            firsts = F.filter(ordered, lambda x, i: (i == 0) | blank(x["line"])
                              | (F.get(ordered, i - 1)["line"] != x["line"]))
            return F.transform(F.sort_array(F.transform(firsts, lambda x: F.struct(x["at"], x["line"]))),
                               lambda x: x["line"])

        return let(F.sort_array(F.transform(lines, lambda x, i: F.struct(x.alias("line"), i.alias("at")))), pick)

    def of_lines(lines: Column) -> Column:
        repeats = let(F.filter(lines, lambda x: ~blank(x)), lambda w: F.size(w) - F.size(F.array_distinct(w)))
        return let(repeats, lambda n: F.struct(
            n.cast("long").alias("dup"),
            F.array_join(F.filter(F.when(n == 0, lines).otherwise(first_ones(lines)),
                                  lambda x: blank(x) | ~line_fails(x, max_symbols)), "\n").alias("clean")))

    def verdict(words: Column, lines: Column) -> Column:
        n, chars = F.size(words).cast("long"), F.length(F.translate(text, SPACES, "")).cast("long")
        return let(repeated_words(words).cast("long"), lambda rep: let(
            (n < min_words) | (rep * 100 > n * max_repeated_pct), lambda failed: F.struct(
                n.alias("n_words"), chars.alias("word_chars"),
                count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
                lines["dup"].alias("n_dup_lines"), rep.alias("n_repeat_words"), failed.alias("base_failed"),
                (~failed & (F.length(F.translate(lines["clean"], SPACES, "")) >= chars * min_kept)).alias("kept"),
                lines["clean"].alias("clean_text"))))

    return let(words_of(text), lambda words: let(let(F.split(text, "\n"), of_lines),
                                                 lambda lines: verdict(words, lines)))


def quality_report(documents: DataFrame, **rules) -> DataFrame:
    """One row per document with its counts and whether it is kept; see `judge`."""
    q = documents.select("doc_id", judge(F.col("text"), **rules).alias("q"))
    return q.select("doc_id", *[F.col("q")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def keep_clean(documents: DataFrame, **rules) -> DataFrame:
    """The documents that pass, with failed lines taken out of their texts; columns as they were.

    `n_chars`, where there is one, follows the cleaned text.
    """
    # A generator, unlike a filter, lets each text be judged once.
    passed = documents.select("*", F.explode(F.filter(
        F.array(judge(F.col("text"), **rules)), lambda q: q["kept"])).alias("__judged"))
    clean = F.col("__judged")["clean_text"]
    own = {"text": clean, "n_chars": F.length(clean).cast("long")}
    return passed.select(*[own[c].alias(c) if c in own else F.col(f"`{c}`") for c in documents.columns])
