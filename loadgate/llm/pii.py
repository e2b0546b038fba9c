"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns with checks find the plain cases. Looser patterns propose
more spans, such as a card number right after a phone number. Several
labelers, each weak on its own, vote on every proposal: the format, a
check of the digits, a gazetteer of prefixes and endings, the words before
it and the characters around it. Expectation maximisation estimates from
the votes alone how reliable each labeler is, and a logistic classifier
trained on the resulting probabilities decides.

Texts are only touched by DataFrame functions. What reaches the driver is
one count per combination of votes, a table of fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.text_spans import blank_out, count_of, cut, let, match_spans, replace_spans, spans_text, tagged, text_blocks


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    Runs of characters are matched possessively and only from their first
    character or the end of the last match (``\\G``). That finds what the
    plain pattern finds, in time linear in the length of a run.
    """

    name: str
    #: A cheap test that every text with a match of either pattern passes.
    hint: str
    pattern: str
    #: What a match must also fulfil.
    check: Callable[[Column], Column]
    #: The looser pattern of the labelers, the known beginnings or endings
    #: of true values, and the words that announce one.
    proposal: str
    gazetteer: str
    context: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


KINDS = (
    Kind("email", "@|[(\\[]at[)\\]]",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda value: F.lit(True),
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
         r"(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$",
         r"(?i)(?:mail|contact|write|courriel|correo|kontakt)\W*$"),
    Kind("ip", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
         r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
         lambda value: value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}\z"),
         r"(?<![0-9.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?!\.?[0-9])",
         r"^(?!0|127|22[4-9]|2[3-5][0-9])",
         r"(?i)(?:\bip|address|host|server|adresse|from)\W*$"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12}",
         r"[0-9](?:[\x20-]?[0-9])++",
         lambda value: F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value)),
         r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])",
         r"^(?:4|5[1-5]|2[2-7]|3[0-9]|6)",
         r"(?i)(?:card|visa|credit|carte|karte|tarjeta|paid)\W*$"),
    Kind("phone", r"\+[0-9]|[0-9]{3}[ .-][0-9]{3}",
         r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda value: F.length(_digits(value)).between(10, 15),
         r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|(?<=[0-9][ .-])[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
         r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\([2-9])",
         r"(?i)(?:phone|tel|call|mobile|fax|telefon|llame)\W*$"),
)
#: Characters of text before a span that the context labeler sees.
CONTEXT_CHARS = 24
#: Smallest probability at which a proposed span counts as personal data.
MIN_PROBABILITY = 0.9

#: Rounds of expectation maximisation and steps of the classifier's descent.
EM_ROUNDS = 50
#: What is expected of a labeler weighs as much as this share of all proposals.
PRIOR_SHARE = 0.5
DESCENT_STEPS = 2000

#: The labelers. Each votes 1 for personal data, -1 against it, or 0.
LABELERS = ("format", "check", "gazetteer", "context", "edges")
_SPAN = "array<struct<start:int,end:int,value:string>>"


def _plain(text: Column, kind: Kind) -> Column:
    """Spans of a kind that its fixed pattern and its check find."""
    found = F.filter(match_spans(text, kind.pattern), lambda span: kind.check(span["value"]))
    return F.when(text.rlike(kind.hint), found).otherwise(F.array().cast(_SPAN))


def _proposed(text: Column, kind: Kind) -> Column:
    """Spans that the looser pattern of a kind proposes, each with the
    labelers' ``votes`` in the order of ``LABELERS``."""

    def label(blocks: Column, span: Column) -> Column:
        value = span["value"]
        before = cut(blocks, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
        around = F.concat(F.right(before, F.lit(1)), F.lit(" "), cut(blocks, span["end"], span["end"] + 1))
        votes = F.array(
            F.when(F.regexp_replace(value, kind.pattern, "") == "", 1).otherwise(-1),
            F.when(kind.check(value), 1).otherwise(-1),
            F.when(value.rlike(kind.gazetteer), 1).otherwise(-1),
            F.when(before.rlike(kind.context), 1).otherwise(0),
            F.when(around.rlike("[A-Za-z0-9]"), -1).otherwise(1))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), votes.alias("votes"))

    labelled = let(text_blocks(text), lambda blocks: F.transform(match_spans(text, kind.proposal), lambda span: label(blocks, span)))
    return F.when(text.rlike(kind.hint), labelled).otherwise(F.array().cast("array<struct<start:int,end:int,votes:array<int>>>"))


def estimate_truth(counts: dict[tuple[str, tuple[int, ...]], int]) -> dict[tuple[str, tuple[int, ...]], float]:
    """Probability that a proposal is personal data, for each kind and
    combination of votes, by expectation maximisation.

    ``counts`` holds the number of proposals of each combination. Labelers
    are taken as independent given the truth; each has a probability of each
    vote for true and for false proposals, and each kind a share of true ones.
    That a labeler is mostly right counts as seen in some proposals. Else those
    that agree by chance could take the others' errors for truth.
    """
    expected, prior = {1: 0.7, 0: 0.2, -1: 0.1}, 1 + PRIOR_SHARE * sum(counts.values())
    truth = {key: (1 + sum(vote > 0 for vote in key[1])) / (2 + sum(vote != 0 for vote in key[1])) for key in counts}
    kinds = {kind for kind, _ in counts}
    for _ in range(EM_ROUNDS):
        weight = {True: {k: n * truth[k] for k, n in counts.items()}, False: {k: n * (1 - truth[k]) for k, n in counts.items()}}
        share = {kind: (1 + sum(w for k, w in weight[True].items() if k[0] == kind)) / (2 + sum(n for k, n in counts.items() if k[0] == kind)) for kind in kinds}
        chance = {(real, i, vote): (prior * expected[vote if real else -vote] + sum(w for k, w in weight[real].items() if k[1][i] == vote)) / (prior + sum(weight[real].values()))
                  for real in (True, False) for i in range(len(LABELERS)) for vote in (-1, 0, 1)}
        for kind, votes in counts:
            real, false = (weighed * math.prod(chance[is_real, i, vote] for i, vote in enumerate(votes))
                           for is_real, weighed in ((True, share[kind]), (False, 1 - share[kind])))
            truth[kind, votes] = real / (real + false)
    return truth


def train_classifier(counts: dict[tuple[str, tuple[int, ...]], int]) -> dict[str, list[float]]:
    """Weights of a logistic classifier per kind: a constant, then one per
    labeler. The labelers' weights are shared between kinds; it is trained on
    the probabilities of ``estimate_truth``. Kinds never proposed are left
    out."""
    truth, total = estimate_truth(counts), sum(counts.values())
    constants, shared = {kind: 0.0 for kind, _ in counts}, [0.0] * len(LABELERS)
    for _ in range(DESCENT_STEPS):
        slope, own = [0.001 * w for w in shared], dict.fromkeys(constants, 0.0)
        for (kind, votes), n in counts.items():
            score = constants[kind] + sum(w * vote for w, vote in zip(shared, votes, strict=True))
            error = (1 / (1 + math.exp(-max(-30.0, min(30.0, score)))) - truth[kind, votes]) * n / total
            own[kind] += error
            slope = [s + error * vote for s, vote in zip(slope, votes, strict=True)]
        constants = {kind: c - own[kind] for kind, c in constants.items()}
        shared = [w - s for w, s in zip(shared, slope, strict=True)]
    return {kind: [constant, *shared] for kind, constant in constants.items()}


def fit(documents: DataFrame) -> dict[str, list[float]]:
    """Train the span classifier on all proposals in the column ``text``."""
    def votes_on(kind: Kind) -> Column:
        return F.transform(_proposed(F.col("text"), kind), lambda span: F.struct(F.lit(kind.name).alias("kind"), span["votes"].alias("votes")))

    proposals = F.concat(*map(votes_on, KINDS))
    rows = (documents.select(F.explode(proposals).alias("p")).groupBy("p.kind", "p.votes").count()).collect()
    return train_classifier({(row["kind"], tuple(row["votes"])): row["count"] for row in rows})


def personal_spans(text: Column, weights: dict[str, list[float]]) -> Column:
    """Two arrays of tagged spans, each sorted by start and then kind as
    listed in ``KINDS``: ``plain``, found by fixed patterns, and ``every``,
    these and the accepted proposals from the text beside those of their
    kind. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    least = math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))

    def more(kind: Kind, own: Column) -> Column:
        def accepted(span: Column) -> Column:
            score = F.lit(weights[kind.name][0])
            for i, weight in enumerate(weights[kind.name][1:]):
                score += F.lit(weight) * F.get(span["votes"], F.lit(i))
            # Whatever the other labelers say, a number that fails its check is none.
            return (F.get(span["votes"], F.lit(LABELERS.index("check"))) > 0) & (score >= least)

        return F.filter(let(blank_out(text, own), lambda rest: _proposed(rest, kind)), accepted)

    def both(plain: Column) -> Column:
        own = [F.get(plain, F.lit(order)) for order in range(len(KINDS))]
        found = [tagged(spans, order, kind.name) for order, (spans, kind) in enumerate(zip(own, KINDS, strict=True))]
        added = [tagged(more(kind, spans), order, kind.name) for order, (spans, kind) in enumerate(zip(own, KINDS, strict=True)) if kind.name in weights]
        return F.struct(F.sort_array(F.concat(*found)).alias("plain"), F.sort_array(F.concat(*found, *added)).alias("every"))

    return let(F.array(*[_plain(text, kind) for kind in KINDS]), both)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.
    Overlapping spans become one, under the kind of the first."""
    return replace_spans(text, spans, lambda span: F.concat(F.lit("<"), span["kind"], F.lit(">")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.

    One row per row of ``documents``: ``doc_id``, the number of plain spans
    of each kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), the digest
    ``base_sha256`` of these spans, and ``spans``, all spans. Both write a
    span as ``kind:start:end`` in characters, end exclusive, by start and
    then kind, joined by commas.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = documents.select("doc_id", personal_spans(F.col("text"), fit(documents)).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", *[count_of(F.col("plain"), kind.name).alias(f"n_{kind.name}") for kind in KINDS],
                        F.sha2(spans_text(F.col("plain")).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("every")).alias("spans"))
