r"""Personal data: candidate spans from patterns, selected by rules and boosted trees.

Generators of high recall propose spans, which may overlap.  Four kinds are
certain once their check passes (e-mail and IP addresses, payment cards, phone
numbers with a country code).  The other candidates (credentials, local phone
numbers, spelt-out e-mail addresses) are scored by boosted trees, one model per
kind, on their format and the text before them; a threshold calibrated on
held-out values selects.  The trees learn from all documents: known credential formats,
assignments to words such as "password", and local phone numbers are the
positive cases.  A number after a word such as "order" is no phone number, and
credentials of a published format need no score.

Everything runs as DataFrame expressions.  Patterns take whole runs at once
(possessive) and start only at the start of a run, so a very long run of
letters or digits costs no more than other text.

Defined results: a null text counts as empty and has no span; repeated rows get
the same spans; an empty table gives an empty result; other columns of the
input take no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.boosting import BoostedTrees, calibrate, fit_boosted_trees
from quarry.llm.common import documents, whole_row
from quarry.session import stored

PRECISION = 0.98
CONTEXT_CHARS = 24

_LOCAL = "A-Za-z0-9._%+-"
#: Kinds that are certain, in the order in which spans at the same place are listed.
BASE_PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What stands before the value in an assignment to a secret word.
_ASSIGNED = r"(?i:pass|pwd|secret|token|key|auth)[A-Za-z0-9_-]{0,12}[\"']?\x20{0,2}[=:]\x20{0,2}"
#: The whole value of such an assignment: up to the closing quote, or else up to white space.
_VALUE = (rf"(?<=[=:\x20\"'])(?:(?<={_ASSIGNED}\")(?:[^\"\\\r\n]|\\.)++(?=\")|(?<={_ASSIGNED}')(?:[^'\\\r\n]|\\.)++(?=')"
          rf"|(?<={_ASSIGNED}[\"']?)[^\s\"'=:]\S*+)")
#: Kinds that the model decides on.
MODEL_PATTERNS = {
    "secret": _VALUE + r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{12,}+",
    "local_phone": r"(?<![0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "spelt_email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,}+\x20?[(\[]at[)\]]\x20?[a-z0-9-]++\x20?[(\[]dot[)\]]\x20?[a-z]{2,10}",
}
#: Published formats of access keys and tokens.
TOKEN_FORMATS = (
    "AKIA[0-9A-Z]{16}", "AIza[0-9A-Za-z_-]{35}", "gh[oprsu]_[0-9A-Za-z]{36,}", "github_pat_[0-9A-Za-z_]{22,}",
    "glpat-[0-9A-Za-z_-]{20,}", "npm_[0-9A-Za-z]{36}", "sk_live_[0-9A-Za-z]{24,}", "xox[abprs]-[0-9A-Za-z-]{10,}",
)
KINDS = (*BASE_PATTERNS, *MODEL_PATTERNS)
#: A text without this string has no match, which saves the search.
_NEEDED = {"email": "@", "phone": "+", "spelt_email": "dot"}
_NEEDED_PATTERN = {"secret": "[0-9=:]"}

_SPAN = "struct<start:int,end:int,kind:int,value:string,before:string>"
_SECRET_WORD = r"(?i)(?:pass|pwd|secret|token|key|auth)[a-z0-9_-]{0,12}[\"']?\x20{0,2}[=:]?[\x20\"']{0,3}$"
_PHONE_WORD = r"(?i)(?:phone|tel|call|mobile|fax)[a-z]{0,3}[\x20.:]{0,3}$"
_NUMBER_WORD = r"(?i)(?:order|invoice|item|part|case|serial|ref|isbn|id|no|nr|number|#)[a-z]{0,6}[\x20.:#]{0,3}$"
#: Of equally good cuts the trees take the first feature's: context says more about new values than their format.
FEATURES = ("kind", "word", "mark", "size", "digits", "runs", "upper", "separators", "longest")


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Matches with code-point positions, from the lengths of the matches and of the text between them."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def add(state, x):
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), x["hit"].alias("value"),
                        F.substring(x["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))
        return F.when(x["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span.cast(_SPAN))).alias("spans")))

    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    present = F.contains(text, F.lit(_NEEDED[kind])) if kind in _NEEDED else text.rlike(_NEEDED_PATTERN.get(kind, "[0-9]"))
    return F.when(present & text.rlike(pattern), F.aggregate(found, start, add, lambda s: s["spans"])).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Checksum of payment cards: every second digit from the right counts double, less 9 above 9."""
    def add(total, place):
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _certain(span: Column) -> Column:
    """Whether a span of a base kind passes its kind's check."""
    value, kind = span["value"], span["kind"]
    digits = F.length(_digits(value))
    parts = F.forall(F.split(value, r"\."), lambda x: F.length(F.regexp_replace(x, "^0+", "")).between(0, 3)
                     & (F.coalesce(F.right(x, F.lit(3)).cast("int"), F.lit(0)) <= 255))
    return (F.when(kind == 0, True).when(kind == 1, parts)
            .when(kind == 2, _luhn(_digits(value))).when(kind == 3, digits.between(9, 15)).otherwise(False))


def _features(span: Column) -> Column:
    """Small integers that describe a candidate's format and context."""
    value, before = span["value"], span["before"]
    size = F.length(value)
    share = lambda pattern, parts: F.floor(parts * F.length(F.regexp_replace(value, pattern, "")) / size).cast("int")
    return F.struct(
        span["kind"].alias("kind"), F.when(before.rlike(_SECRET_WORD), 2).when(before.rlike(_PHONE_WORD), 1)
        .when(before.rlike(_NUMBER_WORD), 3).otherwise(0).alias("word"),
        F.when(before.rlike("[=:\"']\\x20{0,2}$"), 1).otherwise(0).alias("mark"), F.least(F.floor(size / 4), F.lit(12)).cast("int").alias("size"),
        share("[^0-9]", 8).alias("digits"),
        F.least(F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[^0]", "")), F.lit(6)).alias("runs"),
        share("[^A-Z]", 4).alias("upper"), F.least(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), F.lit(4)).alias("separators"),
        F.least(F.floor(F.array_max(F.transform(F.split(value, "[^A-Za-z0-9]+"), F.length)) / 4), F.lit(8)).cast("int").alias("longest"))


def _numbered(features: Column) -> Column:
    """Whether a local phone number follows a word such as "order", so that it numbers something else."""
    return (features["kind"] == KINDS.index("local_phone")) & (features["word"] == 3)


def _inside(span: Column, others: Column) -> Column:
    """Whether one of the others holds the whole span."""
    return F.exists(others, lambda o: (o["start"] <= span["start"]) & (span["end"] <= o["end"]))


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with arrays ``base`` (certain spans) and ``candidates``.

    A candidate has its span, its features, ``token`` (it has a published format),
    ``known`` (format or context leave no doubt) and ``held_out`` (kept from training).
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(whole_row(docs), *[_spans(content, k, p).alias(k) for k, p in (BASE_PATTERNS | MODEL_PATTERNS).items()])
    base = found.select("row", *MODEL_PATTERNS, F.filter(F.concat(*BASE_PATTERNS), _certain).alias("base"))

    def candidate(span):
        token = span["value"].rlike(f"^(?:{'|'.join(TOKEN_FORMATS)})$")
        known = (token | span["before"].rlike(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20{0,2}(?:=\x20{0,2}[\"']?|:\x20{0,2}[\"'])$")
                 | (span["before"].rlike(r"(?i)(?:password|passwd|secret|token|api_?key)\x20{0,2}:\x20{0,2}$") & span["value"].rlike("[0-9]"))
                 | (span["kind"] == KINDS.index("spelt_email")))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), _features(span).alias("features"),
                        token.alias("token"), known.alias("known"), (F.pmod(F.xxhash64(span["value"]), F.lit(4)) == 0).alias("held_out"))

    return base.select("row", "base", F.transform(F.concat(*MODEL_PATTERNS), candidate).alias("candidates"))


def train_selector(found: DataFrame, precision: float = PRECISION) -> dict[int, BoostedTrees]:
    """Boosted trees per kind, from the candidates of all documents; a quarter of the different values calibrates each threshold.

    Only counts per combination of features reach the driver: their number is bounded by the bins.
    """
    each = found.select("base", F.explode("candidates").alias("c"))
    other = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (F.col("c.start") < b["end"]))
    local = (F.col("c.features.kind") == KINDS.index("local_phone")) & ~_numbered(F.col("c.features"))
    counts = (each.withColumn("positive", F.col("c.known") | local).where(F.col("positive") | ~other)
              .groupBy("c.held_out", "c.features").agg(F.sum(F.col("positive").cast("long")).alias("p"), F.count("*").alias("n")).collect())
    counts.sort(key=lambda r: tuple(r.features))

    def fit(kind: int) -> BoostedTrees:
        own = [r for r in counts if r.features.kind == kind]
        if all(r.p == r.n for r in own):
            return BoostedTrees()
        # with few values, none of the positive ones may be among those held out
        test = [r for r in own if r.held_out] if any(r.p for r in own if r.held_out) else own
        cases = lambda rows: ([tuple(r.features) for r in rows], [r.p for r in rows], [r.n - r.p for r in rows])
        return calibrate(fit_boosted_trees(*cases([r for r in own if not r.held_out])), *cases(test), precision)

    return {KINDS.index(k): fit(KINDS.index(k)) for k in MODEL_PATTERNS}


def select_spans(found: DataFrame, models: dict[int, BoostedTrees]) -> DataFrame:
    """``row``, ``base`` and ``spans``: certain spans and the selected candidates that none of them holds whole, by start.

    Spans may overlap.
    """
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    def wanted(c: Column) -> Column:
        good = [(c["features"]["kind"] == kind) & (m.margin(lambda i: c["features"][FEATURES[i]]) >= m.threshold) for kind, m in models.items()]
        return (c["token"] | reduce(lambda x, y: x | y, good)) & ~_numbered(c["features"]) & ~_inside(c, F.col("base"))

    chosen = F.filter("candidates", wanted)
    added = F.transform(chosen, lambda c: F.struct(c["start"].alias("start"), c["features"]["kind"].alias("kind"), c["end"].alias("end")))
    certain = F.transform("base", place)
    return found.select("row", F.array_sort(certain).alias("base"), F.array_sort(F.concat(certain, added)).alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every selected span of the text replaced by its kind in square brackets.

    Spans that overlap are replaced together, up to the furthest end, by the kind of the first.
    """
    found = stored(find_candidates(docs, text), "redaction-candidates")
    models = train_selector(found)
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    marked = select_spans(found, models)
    value = F.col(f"row.`{text}`")

    def replace(state, s):
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["text"].alias("text"))).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(state["text"], F.substring(value, state["at"] + 1, s["start"] - state["at"]), F.element_at(names, s["kind"] + 1)).alias("text")))

    clean = F.when(F.size("spans") == 0, value).otherwise(F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
        lambda s: F.concat(s["text"], F.substring(value, s["at"] + 1, F.length(value)))))
    return marked.select(*[clean.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def pii_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of certain spans per kind, their checksum and all spans, for every document."""
    found = stored(find_candidates(documents(spark, tables).select("doc_id", "text")).select(
        F.struct("row.doc_id").alias("row"), "base", "candidates"), "pii-candidates")
    chosen = select_spans(found, train_selector(found))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(len(BASE_PATTERNS))]
    counts = [(F.size("base") - n).cast("long").alias(f"n_{name}") for name, n in zip(BASE_PATTERNS, counts, strict=True)]
    return chosen.select("row.doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
