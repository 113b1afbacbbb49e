"""Quality rules for documents: plain counts, and how far a text strays from its language.

Two histograms describe a text: its characters by class, and its most common words. Each is
compared with that of all documents of the same language by Jensen-Shannon distance, which
runs from 0 (alike) to 1. Lists, tables, shouting and symbol soup lie far from prose on one
or both. Short texts give no reliable histogram, so only the plain counts judge them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .workspace import Workspace

SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
NO_LETTERS = r"\P{L}+"
SYMBOLS = r"[#*$%&|<>]"
LOWER = r"\p{Ll}+"
CHARACTER_CLASSES = {"upper": r"\p{Lu}+", "digit": r"\p{Nd}+", "space": rf"{SPACES}+", "mark": r"[.,;:!?'\"()\-]+"}
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that stand in ``words`` twice or more, the first included."""
    def covered(starts: Column) -> Column:
        until_next = F.transform(starts, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - s, F.lit(window))))
        return F.aggregate(until_next, F.lit(0).cast("long"), lambda total, n: total + n)

    def equal_neighbours(runs: Column) -> Column:
        places = F.transform(runs, lambda r, k: F.when((F.get(runs, k - 1)["run"] == r["run"]) | (F.get(runs, k + 1)["run"] == r["run"]), r["at"]))
        return _let(F.sort_array(F.array_compact(places)), covered)

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda r, k: F.struct(r.alias("run"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _let(placed, equal_neighbours)).otherwise(F.lit(0).cast("long"))

    def widen(runs: Column, span: int) -> Column:
        """Go from the codes of runs of ``span`` words to those of up to twice as many, until they fill the window."""
        if span == window:
            return count(runs)
        step = min(span, window - span)
        size = F.size(runs) - step
        longer = F.zip_with(F.slice(runs, 1, size), F.slice(runs, step + 1, size), lambda a, b: F.xxhash64(a, b))
        return _let(longer, lambda x: widen(x, span + step))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.coalesce(_let(codes, lambda c: F.when(F.size(c) > window, widen(c, 1))), F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def class_counts(text: Column) -> Column:
    """A struct with the number of characters of each class, and of all."""
    def rest(others: Column) -> Column:  # most characters are lower case: what remains is short
        removed = {name: F.char_length(others) - F.char_length(F.regexp_replace(others, pattern, "")) for name, pattern in CHARACTER_CLASSES.items()}
        counts = {"lower": F.char_length(text) - F.char_length(others), **removed, "all": F.char_length(text)}
        return F.named_struct(*[x for name, n in counts.items() for x in (F.lit(name), n.cast("long"))])
    return _let(F.regexp_replace(text, LOWER, ""), rest)


def class_shares(counts: Column) -> Column:
    """The share of each character class in a text, as an array; characters of no class come last."""
    shares = [counts[c] / counts["all"] for c in ("lower", *CHARACTER_CLASSES)]
    return F.array(*shares, F.greatest(F.lit(0.0), 1 - sum(shares[1:], shares[0])))


def _gap(p: Column, q: Column) -> Column:
    """What one value of two histograms, with shares ``p`` and ``q``, adds to twice their divergence (in bits)."""
    def side(share: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (p + q))).otherwise(0.0)
    return side(p) + side(q)


def language_references(documents: DataFrame, common_words: int = 64, languages: int = 200, least_total: int = 10_000) -> DataFrame:
    """The histograms of each language, over all its documents: (lang, classes, shares), null for all languages together.

    ``classes`` holds the usual (median) share of each character class in a text, so that odd
    texts do not shift it, ``shares`` that of the ``common_words`` most common words among all
    words. Only the ``languages`` largest languages with ``least_total`` words or more have a
    row, so the table is small whatever the column ``lang`` holds.
    """
    rows = documents.select("lang", F.coalesce("text", F.lit("")).alias("text"))
    both = F.explode(F.array_distinct(F.array(F.col("lang"), F.lit(None).cast("string"))))  # each text counts for its language and for all
    texts = rows.where("text <> ''").select(both.alias("of"), class_shares(class_counts(F.col("text"))).alias("share"))
    usual = F.array(*[F.percentile_approx(F.col("share")[k], 0.5) for k in range(len(CHARACTER_CLASSES) + 2)])

    words = (rows.select("lang", F.explode(F.split(F.lower("text"), NO_LETTERS)).alias("word")).where("word <> ''")
             .groupBy("lang", "word").agg(F.count("*").alias("n"))
             .select(both.alias("of"), "word", "n").groupBy("of", "word").agg(F.sum("n").alias("n")))
    stored = Workspace(documents.sparkSession, "rules").store(words, "words")
    totals = (stored.groupBy("of").agg(F.sum("n").alias("total")).where(F.col("total") >= least_total)
              .orderBy(F.col("of").isNotNull(), F.desc("total"), "of").limit(languages + 1))
    ranked = stored.withColumn("rank", F.row_number().over(Window.partitionBy("of").orderBy(F.desc("n"), "word"))).where(F.col("rank") <= common_words)
    shares = (ranked.join(totals.withColumnRenamed("of", "lang"), F.col("of").eqNullSafe(F.col("lang")))
              .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", F.col("n") / F.col("total")))).alias("shares")))
    return shares.join(texts.groupBy("of").agg(usual.alias("classes")), F.col("lang").eqNullSafe(F.col("of"))).select("lang", "classes", "shares")


def class_distance(shares: Column, reference: Column) -> Column:
    """Distance between the character classes of a text and those of its language."""
    gaps = F.zip_with(shares, reference, lambda p, q: _gap(p, q))
    return F.sqrt(F.greatest(F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def word_distance(common: Column, total: Column, reference: Column) -> Column:
    """Distance between the common words of a text and those of its language; all other words count as one.

    ``common`` lists the text's words that are common in some language, ``total`` counts all its words.
    """
    def compare(ordered: Column) -> Column:
        ends = F.transform(ordered, lambda w, k: F.when(~w.eqNullSafe(F.get(ordered, k + 1)), F.struct(w.alias("word"), (k + 1).alias("end"))))
        return _let(F.array_compact(ends), spread)

    def spread(runs: Column) -> Column:
        shares = F.transform(runs, lambda r, k: F.struct(((r["end"] - F.coalesce(F.get(runs, k - 1)["end"], F.lit(0))) / total).alias("p"),
                                                         reference[r["word"]].alias("q")))
        zero = F.struct(*[F.lit(0.0).alias(c) for c in ("gap", "p", "q")])
        seen = F.aggregate(F.filter(shares, lambda s: s["q"].isNotNull()), zero,
                           lambda t, s: F.struct((t["gap"] + _gap(s["p"], s["q"])).alias("gap"), (t["p"] + s["p"]).alias("p"), (t["q"] + s["q"]).alias("q")))
        return _let(seen, finish)

    def finish(seen: Column) -> Column:
        known = F.aggregate(F.map_values(reference), F.lit(0.0), lambda a, b: a + b)
        other = _gap(F.greatest(1 - seen["p"], F.lit(0.0)), F.greatest(1 - known, F.lit(0.0)))
        absent = F.greatest(known - seen["q"], F.lit(0.0))  # a word that the text lacks adds its whole share
        return F.sqrt(F.greatest((seen["gap"] + other + absent) / 2, F.lit(0.0)))

    return _let(F.sort_array(common), compare)


def judge_documents(documents: DataFrame, max_class_distance: float = 0.1, class_chance: float = 1.0,
                    max_word_distance: float = 0.2, word_chance: float = 2.2, least_words: int = 50,
                    **references) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text, lang) with its counts, distances and verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, class_distance and word_distance. A text fails the plain rules with fewer than 20
    words, or with over 30% of its words in repeated runs of eight. Of the others those go that
    lie farther from their language than a given distance. A language without a reference is
    compared with all documents together. Texts of fewer than ``least_words`` words, or in a
    corpus too small for references, are judged by the plain rules alone, and their distances
    are null. A null text counts as empty.
    """
    known = Workspace(documents.sparkSession, "rules").store(language_references(documents, **references), "references")
    rows = known.select("lang", F.map_keys("shares")).collect()  # at most one short row per language
    common = sorted({word for _, words in rows for word in words})
    languages = [lang for lang, _ in rows if lang is not None]
    of = F.when(F.col("lang").isin(languages), F.col("lang"))
    texts = documents.select("doc_id", of.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    text = F.col("text")
    counted = texts.select(
        "doc_id", "lang", class_counts(text).alias("characters"), repeated_lines(text).alias("n_dup_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(F.array_remove(F.split(text, f"{SPACES}+"), ""),
             lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        _let(F.array_remove(F.split(F.lower(text), NO_LETTERS), ""),
             lambda w: F.struct(F.size(w).alias("n"), F.filter(w, lambda x: x.isin(common)).alias("common"))).alias("plain"))
    compared = counted.join(F.broadcast(known.withColumnRenamed("lang", "of")), F.col("lang").eqNullSafe(F.col("of")), "left")
    enough = (F.col("words.n") >= least_words) & (F.col("plain.n") > 0) & F.col("shares").isNotNull()
    far = {"class_distance": class_distance(class_shares(F.col("characters")), F.col("classes")),
           "word_distance": word_distance(F.col("plain.common"), F.col("plain.n"), F.col("shares"))}
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Chance alone moves the histogram of a short text: its distance shrinks with the root of its length.
    chance = 1 / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    strays = ((F.col("class_distance") > max_class_distance + class_chance * chance)
              | (F.col("word_distance") > max_word_distance + word_chance * chance))
    return (compared.select(
                "doc_id", F.col("words.n").alias("n_words"), (F.col("characters.all") - F.col("characters.space")).alias("word_chars"),
                "n_symbols", "n_dup_lines", F.col("words.repeated").alias("n_repeat_words"),
                *[F.when(enough, distance).alias(name) for name, distance in far.items()])
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.coalesce(strays, F.lit(False))).alias("kept"), *far))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
