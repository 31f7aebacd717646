"""Finding license notices anywhere in a text, by MinHash retrieval and exact containment.

A text is a sequence of two-word shingles, cut into windows that overlap by half. Templates are cut
into *pieces* so short that any copy of one lies whole in some window. Windows and pieces that agree
in a MinHash band are candidates, and a candidate is a match if enough of the template's shingles
occur around it. Candidates are found where the texts lie, and only texts with one are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    nvl,
    rank,
    split,
    when,
    xxhash64,
)

from spikeyard.llm.expressions import digest, lower_ascii, or_empty, window_hashes
from spikeyard.llm.frames import literal_table, stage
from spikeyard.llm.license_templates import TEMPLATES, Template
from spikeyard.operators.keyed import lookup, prefilter_by_key_hash, union_by_name

_SHINGLE_WORDS = 2
# How much longer than its template a notice may grow by inserted words, on either side.
_SLACK = 0.25
# At most about this many bands are broadcast at a time. More take further scans of the texts.
_MAX_BROADCAST_BANDS = 1_000_000


def bands_needed(similarity: float, rows: int, miss: float) -> int:
    """The fewest bands of `rows` hashes in which sets this similar fail to meet only by `miss`."""
    collision = similarity**rows
    return 1 if collision >= 1 else math.ceil(math.log(miss) / math.log1p(-collision))


def _tokenize(text: str) -> Column:
    return array_remove(split(lower_ascii(or_empty(text)), r"[^\p{L}\p{N}]+"), "")


def _shingles(text: str) -> Column:
    return window_hashes(_tokenize(text), _SHINGLE_WORDS)


def _compute_lsh_bands(
    rows: DataFrame, size: int, stride: int, n_bands: int, band_rows: int
) -> DataFrame:
    """A row per stretch of `shingles` and band, with the stretch's `start` and the `band_key`.

    The stretch's shingles become the columns `s0`, `s1`, ..., so the hashing is generated code.
    """
    starts = expr(
        f"sequence(0, greatest(size(shingles) - {size - stride + 1}, 0), {stride})"
    )
    first = get("shingles", "start")
    members = {
        f"s{k}": nvl(get("shingles", col("start") + k), first) for k in range(size)
    }
    minima = (
        least(*(xxhash64(member, col("seed") + row) for member in members))
        for row in range(band_rows)
    )
    return (
        rows.withColumn("start", explode(starts))
        .withColumns(members)
        .withColumn(
            "seed", explode(lit(list(range(0, n_bands * band_rows, band_rows))))
        )
        .withColumn("band_key", xxhash64(*minima))
    )


def _find_candidates(
    texts: DataFrame, known: DataFrame, window: int, band_rows: int, miss: float
) -> DataFrame:
    """Per `text_digest`, the distinct `places` where a template may begin."""
    stride = window // 2
    piece = window - stride + 1
    shortest, n_pieces = known.selectExpr("min(n)", "sum(n)").first()
    if not shortest:
        raise ValueError(
            f"Give at least one template, each of {_SHINGLE_WORDS} words or more"
        )
    n_bands = bands_needed(min(shortest, piece) / window, band_rows, miss)
    n_shares = math.ceil(n_pieces * n_bands / _MAX_BROADCAST_BANDS)

    pieces = _compute_lsh_bands(known, piece, 1, n_bands, band_rows).selectExpr(
        "band_key",
        "template",
        "n",
        "start AS lead",
        *(f"s{k} AS p{k}" for k in range(piece)),
    )
    shingled = texts.select("text_digest", _shingles("text").alias("shingles"))
    windows = _compute_lsh_bands(shingled, window, stride, n_bands, band_rows)

    def lies_at(shift: int) -> str:
        members = [*(f"s{k}" for k in range(shift, window)), *["NULL"] * piece]
        return " AND ".join(f"(n <= {k} OR p{k} = {members[k]})" for k in range(piece))

    shift = expr(
        f"CASE {' '.join(f'WHEN {lies_at(k)} THEN {k}' for k in range(window))} END"
    )

    def probe(share: int) -> DataFrame:
        own = pieces.filter(f"pmod(xxhash64(template, lead), {n_shares}) = {share}")
        met = windows.join(broadcast(own), "band_key")
        intact = met.withColumn("shift", shift).filter("shift IS NOT NULL")
        place = "struct(template, n, greatest(start + shift - lead, 0) AS word_offset) AS place"
        return stage(intact.selectExpr("text_digest", place).distinct())

    found = union_by_name(map(probe, range(n_shares)))
    return stage(found.groupBy("text_digest").agg(collect_set("place").alias("places")))


def find_matches(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    least_containment: float = 0.8,
    window: int = 4,
    band_rows: int = 2,
    miss: float = 1e-4,
) -> DataFrame:
    """Every `word_offset` at which a row holds a `template`, by number, and its `containment`.

    Punctuation and the case of A to Z are ignored. The number of bands is chosen so that a text
    with even one piece of a template intact is overlooked with a chance below `miss`.
    `has_version` tells whether all numbers in the template are there too, each after its word.
    """
    known = literal_table(
        docs.sparkSession,
        ({"template": number, **one._asdict()} for number, one in enumerate(templates)),
        "template: int, license: string, family: string, text: string",
    ).withColumns({"words": _tokenize("text"), "shingles": _shingles("text")})
    version = (
        "filter(shingles, (shingle, at) -> words[at + 1] RLIKE '^[0-9]+$') AS version"
    )
    known = stage(
        known.selectExpr("*", "size(shingles) AS n", version).drop("text", "words")
    )
    wordings = known.withColumn("wanted", array_distinct("shingles")).drop(
        "shingles", "n"
    )

    texts = docs.select("doc_id", "text", digest("text").alias("text_digest"))
    candidates = _find_candidates(texts, known, window, band_rows, miss)
    margin = f"(int(n * {_SLACK}) + {window // 2})"
    first = f"greatest(word_offset - {margin}, 0) + 1"
    length = f"n + 2 * {margin}"
    regions = (
        lookup(
            prefilter_by_key_hash(texts, candidates, "text_digest"),
            candidates,
            ["text_digest"],
        )
        .select("doc_id", "text_digest", "places", _shingles("text").alias("shingles"))
        .select("doc_id", "text_digest", "shingles", inline("places"))
        .withColumn("shingles", expr(f"slice(shingles, {first}, {length})"))
    )
    return (
        lookup(regions, wordings, ["template"])
        .withColumn(
            "containment",
            expr("size(array_intersect(wanted, shingles)) / size(wanted)"),
        )
        .filter(col("containment") >= least_containment)
        .withColumn("has_version", expr("size(array_except(version, shingles)) = 0"))
        .drop("shingles", "wanted", "version")
    )


def scan(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, **options
) -> DataFrame:
    """Per `doc_id` and `license` found, the best `containment` and the `word_offset` near it.

    Of the `find_matches` of one family, those that overlap are one notice, and the best contained
    name it. If they lack their version number, or tie without being whole, the family is reported
    in place of a license. Separate notices never compete.

    Null, empty and one-word texts match nothing, and very long ones are searched to their end. Rows
    that share an id, null included, are reported as one document. Other columns are ignored. An
    empty table gives no rows.
    """
    kin = ["doc_id", "text_digest", "family"]
    along = Window.partitionBy(*kin).orderBy("first")
    notice = Window.partitionBy(*kin, "notice")
    reach = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    # A relative's wording can be a word or two longer, which must not join adjacent notices.
    trim = expr("least(n div 3, 2)")
    is_tied = F.min("license").over(notice) != F.max("license").over(notice)
    is_sure = col("has_version") & ((col("containment") == 1) | ~is_tied)
    return (
        find_matches(docs, templates, **options)
        .withColumn("first", col("word_offset") + trim)
        .withColumn("last", expr("word_offset + n") - trim)
        .withColumn("opens", col("first") > reach)
        .withColumn("notice", count_if("opens").over(along))
        .withColumn("place", rank().over(notice.orderBy(desc("containment"))))
        .filter("place = 1")
        .withColumn("license", when(is_sure, col("license")).otherwise(col("family")))
        .groupBy("doc_id", "license")
        .agg(expr("max(struct(containment, -word_offset AS earliness)) AS best"))
        .selectExpr(
            "doc_id", "license", "best.containment", "-best.earliness AS word_offset"
        )
    )
