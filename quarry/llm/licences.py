"""Licence notices: a trained classifier of paragraphs, confirmed by comparison with templates.

Texts are first brought to one form without letter case, line breaks, comment
marks and punctuation.  Standard headers and full licence texts are known by
their opening and closing words, and each becomes one paragraph.  The other
paragraphs are the sentences around licence words, at most ``CONTEXT`` words to
each side.

Logistic regressions over word unigrams and bigrams give each paragraph the odds
of being a notice, and of each family, so that a choice of licences counts for
every family it offers.  A family also needs one of its names or openings in the
paragraph.  A notice that confirms no family is ``unknown`` if it names some licence,
from odds on that hardly any sentence without a notice reaches.  Training takes a few thousand
sentences made from the lists in ``licence_texts`` and nothing from the corpus,
so a document's result doesn't depend on the others.

Defined results: null and empty texts have no notice; texts of any length are
read whole; repeated rows count once; tied odds go to the family that comes last
in the alphabet; an empty table gives an empty result; other columns take no part.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import documents
from quarry.llm.licence_texts import CHOICES, MENTIONS, NAMES, NOTICES, ORDINARY, OTHERS, RESERVED, TEXTS
from quarry.session import stored

UNKNOWN, PROPRIETARY = "unknown", "proprietary"
FAMILIES = (*NAMES, PROPRIETARY)
#: Words of a sentence that are judged on each side of a licence word.
CONTEXT = 14
#: Rate at which training sentences without a notice may pass for an unknown licence.
FALSE_RATE = 0.002
#: Paragraphs between a title or introduction and the licence text that it belongs to.
INTRODUCTION = 4

#: Words without which nothing is a notice.
_SIGNAL = (r"li[cz]en[scz]|\b[al]?gpl|\bcc[ -]?by\b|\bcc0|creative\s+commons|wtfpl|\b(?:mpl|epl|cddl|ofl|eupl)\b|rights\s+reserved|written\s+permission"
           r"|may\s+be\s+reproduced|under\s+(?:the\s+)?(?:mit|bsd|isc|apache|zlib|boost)\b|full-text")
#: Words that open a licence text without naming a licence.
_OPENING = r"permission|redistribution\s+and|is\s+provided|unencumbered|what\s+the\s+fuck"
#: Steps to the common form, in patterns that Java and Python read alike.
_CANONICAL = (
    (r"[\x00-\x20\"#$%&'()*,/:;<=>@\[\\\]^_`{|}~ ©‘’“”]+", " "),
    (r"(?<= )[-+!.]+ ", ""),
    (r" (v|ver|no|inc|ltd|corp|co)\. ", " $1 "),
    (r"-licen[cs]ed\b", " licensed"), (r"\bcreative commons\b", "cc"), (r"\bcc zero\b", "cc0"), (r"\bcc attribution\b", "cc by"), (r"\bcc-by\b", "cc by"),
    (r"(?<=\bcc by)([a-z -]*?)[ -]non-?commercial\b", "$1-nc"), (r"(?<=\bcc by)([a-z -]*?)[ -]share-?alike\b", "$1-sa"),
    (r"(?<=\bcc by)([a-z -]*?)[ -]no-?deriv(?:ative)?s?(?: works)?\b", "$1-nd"),
    (r"(?<=\bcc by)((?:-nc)?)[ -](nc|sa|nd)\b", "$1-$2"), (r"(?<=\bcc by-nc)[ -](sa|nd)\b", "-$1"), (r"(?<=\bcc by)((?:-[a-z]+)*)-(?=[0-9])", "$1 "),
    (r"\b(apache|[al]?gpl|mpl|epl|cddl|eupl|ofl|bsl|artistic|cc0|bsd)[ -]?v?([0-9][0-9.]*)(?:-or-later|-only|\+)?", "$1 $2"),
)
_MARK = "full-text"
#: A statement that names a licence, whichever it is: the template of the unknown family.
_NAMED = (r"identifier [a-z0-9]|(?:under|of|to|by|with) (?:the |an? )?(?!(?:the|this|that|an?|its|their|any|each|all|both|either|these|those|above|following|same|said|terms)\b)"
          r"(?:[^ ]+ ){1,7}?licen[cs]e\b|lizenz\b|licencia [^ ]")


def canonical(text: Column) -> Column:
    """A text in one line of lower-case words, without comment marks and most punctuation."""
    out = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    for pattern, replacement in _CANONICAL:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def _ngrams(words: Column) -> Column:
    """Distinct words and pairs of neighbours."""
    pairs = F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                                 lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(words, pairs))


def _plain(pattern: str) -> str:
    """Words that an opening's pattern matches: optional parts left out, first choices taken."""
    return re.sub(r"[?:]|\[[^\]]*\]\+?", " ", re.sub(r"\(\?:([^|()]*)[^()]*\)", r"\1", re.sub(r"\(\?:[^()]*\)\?", "", pattern)))


def training_sentences() -> list[tuple[str, list[str], bool]]:
    """Sentences with the families that they place something under, and whether they are notices."""
    rows = [(text, [], False) for text in ORDINARY] * 4
    rows += [(text, [PROPRIETARY], False) for text in RESERVED] * 8
    rows += [(f"{_MARK} {_plain(opening)}", [family] if family in NAMES else [], True) for family, opening, _ in TEXTS] * 4
    every = [(family, name) for family, names in NAMES.items() for name in names]
    for k, (family, name) in enumerate(every):
        rows += [(frame.format(name), [family], True) for frame in NOTICES]
        other, second = every[(k * 7 + 11) % len(every)]
        rows += [(frame.format(name, second), sorted({family, other}), True) for frame in CHOICES]
        rows += [(frame.format(name, second), [], False) for frame in MENTIONS]
    for name in OTHERS:
        rows += [(frame.format(name), [], True) for frame in NOTICES] + [(frame.format(name, name), [], False) for frame in MENTIONS]
    return rows


def train_paragraph_classifier(spark: SparkSession, steps: int = 120) -> tuple[dict[str, list[float]], list[float], float]:
    """Weights per n-gram (one per family, then one for "a notice"), biases, and the odds from which a notice without a family is unknown."""
    sentences = spark.createDataFrame(training_sentences(), "text string, families array<string>, notice boolean")
    rows = sentences.select(_ngrams(F.filter(F.split(canonical(F.col("text")), " "), lambda w: w != "")).alias("grams"), "families", "notice").collect()
    place = {g: i for i, g in enumerate(sorted({g for r in rows for g in r.grams}))}
    x, y = np.zeros((len(rows), len(place) + 1), np.float32), np.zeros((len(rows), len(FAMILIES) + 1), np.float32)
    x[:, -1] = 1
    for i, r in enumerate(rows):
        x[i, [place[g] for g in r.grams]] = 1
        y[i, [FAMILIES.index(f) for f in r.families]] = 1
        y[i, -1] = r.notice
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):  # Adam on the whole set
        slope = x.T @ (1 / (1 + np.exp(-(x @ w))) - y) / len(x) + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    odds = np.sort((x @ w[:, -1])[y[:, -1] == 0])
    threshold = max(0.0, float(odds[int((1 - FALSE_RATE) * (len(odds) - 1))]))
    return {g: w[i].astype(float).round(4).tolist() for g, i in place.items()}, w[-1].astype(float).round(4).tolist(), threshold


def _paragraphs(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Licence texts and the surroundings of licence words: doc_id, text_hash, sentence, part, notice, whole."""
    # one pass over a text: each licence text shrinks to its opening words
    shapes = "|".join(f"({opening})\\b.{{0,80000}}?(?:{closing})" for _, opening, closing in TEXTS)
    openings = "".join(f"${k + 1}" for k in range(len(TEXTS)))
    found = docs.where(F.col(text).rlike(f"(?i){_SIGNAL}|{_OPENING}")).select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), canonical(F.col(text)).alias("line")).distinct()
    line = F.regexp_replace("line", rf"\b(?:{shapes})", f". {_MARK} {openings} . ")
    # reserved rights often stand between other lines without a full stop
    line = F.regexp_replace(line, r"\b(all rights reserved)\b", ". $1 . ")
    sentences = F.transform(F.split(line, r"(?: ?[.!?]+ )+"), lambda s, i: F.struct(i.alias("sentence"), s.alias("text")))
    around = rf"(?:[^ ]+ ){{0,{CONTEXT}}}[^ ]*(?:{_SIGNAL})[^ ]*(?: [^ ]+){{0,{CONTEXT}}}"
    judged = found.select("doc_id", "text_hash", F.explode(F.filter(sentences, lambda s: s["text"].rlike(_SIGNAL))).alias("s"))
    whole = F.col("s.text").contains(_MARK)
    return judged.select("doc_id", "text_hash", "s.sentence", whole.alias("whole"), F.posexplode(
        F.when(whole, F.array("s.text")).otherwise(F.regexp_extract_all("s.text", F.lit(around), F.lit(0)))).alias("part", "notice"))


def _confirmed(family: str) -> Column:
    """Whether a paragraph has one of the family's names, or an opening of its texts."""
    names = RESERVED if family == PROPRIETARY else NAMES[family]
    shapes = [re.escape(n).replace(r"\ ", " ").replace(r"\-", "-") for n in names] + [opening for f, opening, _ in TEXTS if f == family]
    return F.col("notice").rlike(rf"(?:^| )(?:{'|'.join(shapes)})(?: |$)")


def scan_licences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per licence notice and family: doc_id, sentence, part (places in the text), family, odds, notice."""
    spark = docs.sparkSession
    weights, bias, threshold = train_paragraph_classifier(spark)
    model = spark.createDataFrame(list(weights.items()), "gram string, weights array<double>")
    found = stored(_paragraphs(docs, text, doc_id), "licence-paragraphs")
    key = ["doc_id", "text_hash", "sentence", "part"]
    words = F.filter(F.split("notice", " "), lambda w: w != "")
    grams = found.select(*key, "notice", "whole", F.explode(_ngrams(words)).alias("gram")).join(F.broadcast(model), "gram")
    odds = [(F.sum(F.col("weights")[k]) + bias[k]).alias(f"odds{k}") for k in range(len(bias))]
    scored = grams.groupBy(*key).agg(F.first("notice").alias("notice"), F.first("whole").alias("whole"), *odds)
    notice_odds = F.col(f"odds{len(FAMILIES)}")
    families = F.filter(F.array(*[F.when((F.col(f"odds{k}") > 0) & _confirmed(f) & (F.lit(f == PROPRIETARY) | (notice_odds > 0)), F.struct(F.col(f"odds{k}").alias("odds"), F.lit(f).alias("family")))
                                  for k, f in enumerate(FAMILIES)]), lambda f: f.isNotNull())
    unknown = F.when((notice_odds > threshold) & (F.col("whole") | F.col("notice").rlike(_NAMED)), F.array(F.struct(notice_odds.alias("odds"), F.lit(UNKNOWN).alias("family"))))
    judged = (scored.select(*key, "notice", "whole", families.alias("families"), unknown.alias("unknown"))
              .select(*key, "notice", "whole", F.when(F.size("families") > 0, F.col("families")).otherwise(F.col("unknown")).alias("families"))
              .where("families IS NOT NULL"))
    # a title, introduction or copyright line belongs to the licence text after it
    order = Window.partitionBy("doc_id", "text_hash").orderBy("sentence", "part").rowsBetween(1, Window.unboundedFollowing)
    following = F.first(F.when(F.col("whole"), F.struct("sentence", F.col("families.family").alias("families"))), ignorenulls=True).over(order)
    rows = judged.withColumn("text_after", following).select("*", F.explode("families").alias("f"))
    introduces = (F.coalesce(F.col("text_after.sentence") - F.col("sentence") <= INTRODUCTION, F.lit(False)) & ~F.col("whole")
                  & (F.array_contains("text_after.families", F.col("f.family")) | F.col("f.family").isin(UNKNOWN, PROPRIETARY)))
    return rows.where(~introduces).select(*key, "f.family", "f.odds", "notice")


def licence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its number of licence notices, their families, and the family of the surest one."""
    docs = documents(spark, tables)
    notices = scan_licences(docs).groupBy("doc_id").agg(
        F.count("*").alias("n_notices"), F.array_sort(F.collect_set("family")).alias("families"),
        F.max_by("family", F.struct(F.col("family") != UNKNOWN, "odds", "family")).alias("licence"))
    return (docs.select("doc_id").join(notices, "doc_id", "left")
            .select("doc_id", F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices"), "licence", "families"))


def licence_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Licence families found in each document, with the number of notices; reserved rights are no licence."""
    return (scan_licences(documents(spark, tables)).where(F.col("family") != PROPRIETARY)
            .groupBy("doc_id", "family").agg(F.count("*").alias("notices")))
