"""Licence notices in texts: min-hash bands over overlapping windows find templates, containment confirms them.

All of it is DataFrame functions. A template and a text are compared as sets of five-word
shingles. Texts are first narrowed to those with an anchor word: for each template, words are
chosen so that more of its shingles hold one of them than may be missing from a match, so no match
is without an anchor. The words of such a text are cut into windows that overlap by three
quarters, in a few lengths, one for each range of template sizes. A window and a template become
a candidate if they share any of 16 one-value bands, which a window holding four fifths of a
template does in more than 99.9% of cases. Then the shingles around the window are compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import texts_of
from starloom.llm.license_texts import LICENSE_TEXTS

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 16
# Window lengths in shingles; a template is looked for in the shortest that it fills by four fifths at most.
WINDOWS = (1, 4, 10, 40, 160, 640)
# Words in a stretch of text within which matches are compared with each other.
STRETCH = 640
_SEPARATORS = r"[^\p{L}\p{N}]+"


def _words(text: str | Column) -> Column:
    return F.filter(F.split(F.lower(text), _SEPARATORS), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of all five-word shingles in order; none for fewer words."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))


def _nearest(shingles: Column, mask: int) -> Column:
    """The smallest shingle hash after its bits were flipped by ``mask``."""
    return F.array_min(F.transform(shingles, lambda h: h.bitwiseXOR(F.lit(mask))))


def _bands(shingles: Column) -> Column:
    """16 min-hashes: for each of as many fixed numbers, the shingle hash that is nearest to it bit by bit."""
    masks = [(k * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63) for k in range(1, BANDS + 1)]
    return F.array(*[F.struct(F.lit(k).alias("band"), _nearest(shingles, mask).alias("value")) for k, mask in enumerate(masks)])


def _window_keys(shingles: Column, length: int) -> Column:
    """(length, start, band, value) of every window of ``length`` shingles, one starting each quarter of it."""
    def keys(start: Column) -> Column:
        return F.transform(_bands(F.slice(shingles, start, length)), lambda b: F.struct(
            F.lit(length).alias("length"), start.alias("start"), b["band"].alias("band"), b["value"].alias("value")))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(shingles), F.lit(max(1, length // 4))), keys))


def _keys_of_marked(texts: DataFrame, lengths: Sequence[int], marks: Sequence[int]) -> DataFrame:
    """(doc_id, length, start, band, value) of the windows of every text that has one of the shingles ``marks``.

    A window only shares a band with a template by a shingle of it, so other texts need no min-hashes.
    """
    keys = F.concat(*[_window_keys(F.col("shingles"), n) for n in lengths])
    return texts.select("doc_id", F.inline(F.when(F.exists("shingles", lambda h: h.isin(list(marks))), keys)))


def anchor_words(texts: Sequence[str], containment: float = CONTAINMENT) -> list[str]:
    """Words of which every match of one of the texts has at least one."""
    chosen: set[str] = set()
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        shingles = [set(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]
        allowed = (1 - containment) * len(shingles)
        open_ = [s for s in shingles if not s & chosen]
        while len(shingles) - len(open_) <= allowed:
            counts = Counter(w for s in open_ for w in s)
            best = max(counts, key=lambda w: (len(w) >= 7, counts[w], w))
            chosen.add(best)
            open_ = [s for s in open_ if best not in s]
    return sorted(chosen)


def _window_of(size: Column) -> Column:
    """The window length that templates of this many shingles are looked for in."""
    fitting = F.coalesce(*[F.when(size <= max(1, int(w * 0.8)), F.lit(w)) for w in WINDOWS], F.lit(WINDOWS[-1]))
    return fitting.cast("int")


def scan(documents: DataFrame, templates: Sequence[tuple[str, str]] = LICENSE_TEXTS, containment: float = CONTAINMENT) -> DataFrame:
    """Licences found in every whole text: (doc_id, license, containment, words_before).

    One row for each document and licence, with the greatest share of a template's shingles that
    stands together and the number of words before that place. Where templates of one family,
    such as two versions of a licence, match at the same place, the best matching ones count.
    Case, punctuation and line breaks don't matter. Null, empty and short texts have no licence.
    Repeated rows give one result. Templates have at least five words.
    """
    spark = documents.sparkSession
    known = (spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, body string")
             .withColumn("wanted", F.array_distinct(_shingles(_words(F.col("body")))))
             .withColumn("length", _window_of(F.size("wanted"))))
    bands = known.select("template", "length", F.inline(_bands(F.col("wanted"))))

    lengths = sorted({r["length"] for r in known.select("length").distinct().collect()})
    anchors = "|".join(map(re.escape, anchor_words([text for _, text in templates], containment)))
    texts = (texts_of(documents).filter(F.lower("text").rlike(anchors))
             .select("doc_id", _words(F.col("text")).alias("words")).filter(F.size("words") >= SHINGLE_WORDS)
             .select("doc_id", _shingles(F.col("words")).alias("shingles")))
    # Only windows' keys leave a text's row; its shingles stay until a template is to be confirmed.
    # The templates' shingles and bands are as many as the templates ask for, whatever the input.
    marks = [r["mark"] for r in known.select(F.explode("wanted").alias("mark")).distinct().collect()]
    hits = (_keys_of_marked(texts, lengths, marks).join(F.broadcast(bands), ["length", "band", "value"])
            .select("doc_id", "template", "length", "start").distinct())
    # What a match may reach beyond its window on either side is compared as well.
    first_near = F.greatest(F.lit(1), F.col("start") - F.col("length"))
    candidates = (hits.join(texts, "doc_id")
                  .select("doc_id", "template", first_near.alias("from"), F.slice("shingles", first_near, F.col("length") * 3).alias("around"))
                  .join(F.broadcast(known.select("template", "license", "wanted")), "template"))
    share = F.size(F.array_intersect("wanted", "around")) / F.size("wanted")
    places = F.transform(F.array_intersect("wanted", "around"), lambda h: F.array_position("around", h))
    # The GNU licences' notices differ in a word or two.
    family = F.regexp_extract(F.regexp_replace("license", "^[AL]GPL", "GPL"), r"^[A-Za-z]+", 0)
    found = (candidates.withColumn("containment", share).filter(F.col("containment") >= containment)
             .select("doc_id", "license", family.alias("family"), "containment", (F.col("from") + F.array_min(places) - 2).alias("first"),
                     (F.col("from") + F.array_max(places) - 2).alias("last")).distinct())

    def middle(match: Column) -> Column:
        return F.floor((match["first"] + match["last"]) / 2)

    def beaten(match: Column) -> Column:
        return F.exists("near", lambda other: (other["containment"] > match["containment"]) & middle(match).between(other["first"], other["last"]))

    # Matches meet in every stretch of text that they touch, and are judged in that of their middle.
    stretch = F.explode(F.sequence(F.floor(F.col("first") / STRETCH), F.floor(F.col("last") / STRETCH)))
    near = (found.withColumn("stretch", stretch).groupBy("doc_id", "family", "stretch")
            .agg(F.collect_list(F.struct("license", "containment", "first", "last")).alias("near")))
    kept = F.filter("near", lambda m: (F.floor(middle(m) / STRETCH) == F.col("stretch")) & ~beaten(m))
    return (near.select("doc_id", F.inline(kept)).groupBy("doc_id", "license")
            .agg(F.max(F.struct("containment", (-F.col("first")).alias("before"))).alias("best"))
            .select("doc_id", "license", "best.containment", (-F.col("best.before")).cast("long").alias("words_before")))
