"""Find and mask personal data by weak supervision.

Strict patterns for e-mail addresses, IP addresses, payment cards and international
phone numbers always count.  Looser patterns propose further spans.  On each of those
several labelers vote: the form of the span itself, a list of words that announce
personal data, words that announce other numbers, and the signs around the span.
Expectation-maximisation estimates from all votes in the corpus how reliable each
labeler and each loose pattern is; these estimates are the weights of the classifier that
decides on every proposed span.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.text import let, lower_ascii
from storeline.session import stored

KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("local_phone", "spelled_email", "iban")

_LOCAL = "A-Za-z0-9._%+-"
#: Each pattern can only start where no earlier character could have begun the same match, so long runs are read once.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+A-Za-z.,-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,5}(?![0-9A-Za-z])",
    "spelled_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}+\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]{2,64}+(?:\x20?[\[(](?:dot|DOT)[\])]\x20?|\.)[A-Za-z]{2,12}",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])",
}
#: What a text must contain for a pattern to be tried.
HINTS = {"email": "@", "phone": "+", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "local_phone": "[0-9][\\x20./-][0-9]",
         "spelled_email": "(?i)[\\[(]at[\\])]", "iban": "[A-Z]{2}[0-9]{2}"}

#: Words that announce personal data, in English, German, French and Spanish.
CUES = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax", "contact", "whatsapp", "telefon", "handy", "anruf", "rufnummer",
        "téléphone", "portable", "appelez", "teléfono", "móvil", "llame", "mail", "email", "e-mail", "correo", "courriel", "iban", "account", "konto", "compte", "cuenta")
#: Words that announce numbers of other things.
OTHER_CUES = ("isbn", "issn", "page", "pages", "pp", "version", "order", "invoice", "item", "no", "nr", "article", "section", "figure", "table", "seite", "siehe", "página", "artículo", "eur", "usd")
#: How much text before and after a span the labelers see, in characters.
CONTEXT = 24
LABELERS = ("form", "cue", "other_cue", "surroundings")
#: What is believed before any span is seen: how often a labeler is right, and how many spans of each loose kind are personal.
TRUST = 0.82
PERSONAL = {"local_phone": 0.25, "spelled_email": 0.6, "iban": 0.6}


def _matches(text: Column, kind: str) -> Column:
    """All matches of a pattern from left to right, with start and end in characters."""
    pattern = PATTERNS[kind]
    span = "array<struct<kind:string,start:int,end:int,text:string>>"
    none = F.array().cast(span)

    def place(found: Column) -> Column:
        # What lies between the matches tells where they are.
        def step(state: Column, i: Column, gaps: Column) -> Column:
            start = state["at"] + F.length(F.get(gaps, i))
            end = start + F.length(F.get(found, i))
            one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), F.get(found, i).alias("text"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).cast(span).alias("spans"))

        count = F.sequence(F.lit(0), F.size(found) - 1)
        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: F.aggregate(
            count, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda s, i: step(s, i, gaps), lambda s: s["spans"]))).otherwise(none)

    return F.when(text.rlike(HINTS[kind]) if len(HINTS[kind]) > 1 else text.contains(HINTS[kind]),
                  let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(none)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    each = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return let(_digits(text), lambda d: F.when(F.length(d).between(13, 19), luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, by kind and then by start.

    Matches are taken from left to right without overlap within a kind; those that fail
    their check (address parts, check digit, number of digits) are dropped.
    """
    valid = lambda kind: F.filter(_matches(text, kind), lambda m: _valid(kind, m["text"]))
    return F.concat(*map(valid, KINDS))


def _votes(text: Column, m: Column, kind: str) -> Column:
    """The labelers' votes on one proposed span: 1 for personal, -1 against, 0 for no opinion."""
    before = lower_ascii(F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT))))
    after = F.substring(text, m["end"] + 1, 3)
    named = lambda cues: F.size(F.array_intersect(F.split(before, r"[^\p{L}-]+"), F.array(*map(F.lit, cues)))) > 0
    n = F.length(_digits(m["text"]))
    form = {"local_phone": F.when(n.between(9, 12), 1).otherwise(-1), "spelled_email": F.lit(1), "iban": F.when(n >= 10, 1).otherwise(-1)}[kind]
    numbers = before.rlike(r"[0-9$€£%#*=/]\s*$") | after.rlike(r"^\s*[0-9$€£%*=/]")
    # A telephone number without a cue looks like any number; the other kinds have a form of their own.
    return F.struct(form.alias("form"), F.when(named(CUES), 1).otherwise(-1 if kind == "local_phone" else 0).alias("cue"),
                    F.when(named(OTHER_CUES), -1).otherwise(0).alias("other_cue"), F.when(numbers, -1).otherwise(0).alias("surroundings"))


def proposed_spans(text: Column, strict: Column) -> Column:
    """Spans of the loose patterns that touch no strict one, with the labelers' votes."""
    free = lambda m: ~F.exists(strict, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    voted = lambda kind: F.transform(F.filter(_matches(text, kind), free), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), _votes(text, m, kind).alias("votes")))
    return F.concat(*map(voted, LOOSE_KINDS))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds of each kind and of each labeler's vote; a span with a positive sum is personal."""

    kinds: dict[str, float]
    votes: tuple[float, ...]

    def score(self, kind: str, votes: tuple[int, ...]) -> float:
        return self.kinds[kind] + sum(w * v for w, v in zip(self.votes, votes))

    def accepts(self, span: Column) -> Column:
        score = F.lit(0.0)
        for kind, weight in self.kinds.items():
            score = F.when(span["kind"] == kind, weight).otherwise(score)
        for name, weight in zip(LABELERS, self.votes):
            score = score + span["votes"][name] * F.lit(weight)
        return score > 0


def estimate_classifier(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> SpanClassifier:
    """Learn from ``(kind, votes, count)`` how far each labeler and each kind can be trusted.

    Expectation-maximisation: the chance of each pattern to be personal follows from the
    reliabilities and these from the chances.  A labeler without an opinion says nothing.
    What was believed at the start weighs as much as all spans together, so the result
    depends on the mix of the spans but not on their number, and no labeler takes over.
    """
    total = sum(n for *_, n in patterns)
    right, share = [TRUST] * len(LABELERS), dict(PERSONAL)
    odds = lambda p: math.log(p / (1 - p))
    for _ in range(rounds):
        now = SpanClassifier({k: odds(p) for k, p in share.items()}, tuple(map(odds, right)))
        labelled = [(kind, votes, n / total, 1 / (1 + math.exp(-now.score(kind, votes)))) for kind, votes, n in patterns]
        for kind in share:
            own = [(n, p) for k, _, n, p in labelled if k == kind]
            share[kind] = (sum(n * p for n, p in own) + PERSONAL[kind]) / (sum(n for n, _ in own) + 1)
        for k in range(len(right)):
            cast = [(n, p if votes[k] > 0 else 1 - p) for _, votes, n, p in labelled if votes[k]]
            right[k] = (sum(n * p for n, p in cast) + TRUST) / (sum(n for n, _ in cast) + 1)
    return SpanClassifier({k: odds(p) for k, p in share.items()}, tuple(map(odds, right)))


def train_classifier(spans: DataFrame) -> SpanClassifier:
    """Train on all proposed spans of the corpus, one row each in column ``span``.

    Only counts per kind and vote pattern reach the driver; the votes allow no more
    than 3 kinds times 81 patterns.
    """
    votes = [F.col("span.votes")[name].alias(name) for name in LABELERS]
    rows = spans.groupBy(F.col("span.kind").alias("kind"), *votes).count().orderBy("kind", *LABELERS).collect()
    return estimate_classifier([(r["kind"], tuple(r[name] for name in LABELERS), r["count"]) for r in rows])


def _span_columns(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return let(strict_spans(text), lambda s: F.struct(
        F.transform(s, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).alias("strict"),
        proposed_spans(text, s).alias("proposed")))


def _accepted(spans: Column, classifier: SpanClassifier) -> Column:
    return F.transform(F.filter(spans["proposed"], classifier.accepts), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, strict, added)`` for every row: spans of kind, start and end in characters.

    ``strict`` holds the strict patterns' spans and ``added`` those the classifier
    accepts besides.  A NULL text has no spans.
    """
    found = stored(docs.select(F.col(id_col).alias("id"), _span_columns(F.col(text_col)).alias("spans")), "spans")
    classifier = train_classifier(found.select(F.explode("spans.proposed").alias("span")))
    return found.select("id", F.col("spans.strict").alias("strict"), _accepted(F.col("spans"), classifier).alias("added"))


def mask(text: Column, spans: Column) -> Column:
    """Replace every span by its kind in angle brackets; overlapping spans become one."""
    def step(state: Column, m: Column) -> Column:
        new = F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, m["start"] - state["at"]), F.concat(F.lit("<"), F.upper(m["kind"]), F.lit(">"))))
        return F.struct(F.greatest(state["at"], m["end"]).alias("at"), F.when(m["start"] >= state["at"], new).otherwise(state["parts"]).alias("parts"))

    ordered = F.array_sort(F.transform(spans, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(ordered, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts replaced by ``<EMAIL>``, ``<PHONE>`` and so on."""
    spans = _span_columns(docs[text_col])
    classifier = train_classifier(docs.select(F.explode(spans["proposed"]).alias("span")))
    clean = let(spans, lambda s: mask(docs[text_col], F.concat(s["strict"], _accepted(s, classifier))))
    return docs.select(*(clean.alias(c) if c == text_col else docs[c] for c in docs.columns))
