"""Jobs that search the image library and join the matches to neuron responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spikeyard.functions.vectors import EMBEDDING_SIZE
from spikeyard.operators import showings, text_model, text_search, vector_index
from spikeyard.operators.keyed import lookup, top_k
from spikeyard.operators.vector_search import (
    MatchCriteria,
    candidates,
    rank_matches,
    select_valid_vectors,
)
from spikeyard.runtime import materialize, materialize_with_count
from spikeyard.schemas import IMAGE_KEY
from spikeyard.sources.tables import read_table, read_tables
from spikeyard.sources.warehouse import Change, Snapshot, Warehouse

TEXT_VECTORS = "stimulus_text_vectors"
WORD_VECTORS = "word_vectors"

_RANKED = [
    "query_id AS search_id",
    "match_rank",
    f"item_id AS {IMAGE_KEY}",
    "similarity",
]


def search_stimuli(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the exact top `k` images by cosine similarity for each saved search."""
    searches, stimuli = read_tables(spark, data_dir, "searches", "stimuli")
    return _with_labels(_top_k_images(searches, stimuli, k), stimuli)


def search_stimuli_approx(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    k: int = 10,
    recall: float = 0.98,
    reuse_index: bool = False,
) -> DataFrame:
    """Run the saved searches on an approximate nearest neighbor index to avoid a full scan.

    The index is written to the warehouse and contains every image with a valid embedding, so it
    supports any `k`. The search expands until it roughly reaches the target `recall`. With
    `reuse_index`, the existing index is queried and the image library is not read.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not reuse_index:
        images = select_valid_vectors(read_table(spark, data_dir, "stimuli"), IMAGE_KEY)
        index = vector_index.build_index(images)
        warehouse.publish(index_centres=index.centres, index_members=index.members)
    searches = select_valid_vectors(
        read_table(spark, data_dir, "searches"), "search_id"
    )
    matches = vector_index.search_index(
        read_index(warehouse.snapshot()), searches, k, recall
    )
    return matches.selectExpr(*_RANKED)


def similar_stimuli(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.92
) -> DataFrame:
    """Find each image's approximate `k` nearest neighbors, for selecting similar distractors.

    Uses an index to avoid an all-pairs comparison while roughly reaching the target `recall`.
    """
    images = select_valid_vectors(read_table(spark, data_dir, "stimuli"), IMAGE_KEY)
    # Request k + 1 matches because each image matches itself. Ties are broken by ascending name, so
    # duplicates of a vector beyond the first k + 1 can never be returned. They are left out of the
    # index but still used as queries.
    index = vector_index.build_index(top_k(images, ["vector"], ["id"], k + 1, "copy"))
    index = index._replace(members=materialize(index.members))
    neighbors = vector_index.search_index(index, images, k + 1, recall).filter(
        "query_id != item_id"
    )
    return rank_matches(neighbors, k).selectExpr(
        f"query_id AS {IMAGE_KEY}",
        "match_rank",
        "item_id AS neighbor_file",
        "similarity",
    )


def search_stimuli_by_word(
    spark: SparkSession, data_dir: str, text: str | None = None
) -> DataFrame:
    """Find images matching all words of each saved search, or of `text` if given, ignoring case."""
    searches, stimuli = read_tables(spark, data_dir, "searches", "stimuli")
    if text is not None:
        searches = spark.range(1).toDF("search_id").withColumn("search_text", lit(text))
    return text_search.search_by_word(searches, stimuli)


def search_to_neurons(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the neurons that fired for each search's top `k` images, with their firing rates."""
    top_matches = _top_k_images(*read_tables(spark, data_dir, "searches", "stimuli"), k)
    recording_tables = read_tables(spark, data_dir, "neurons", "trials", "sessions")
    return showings.find_neurons_for_matches(
        materialize(top_matches.select("search_id", IMAGE_KEY)), *recording_tables
    )


def embed_stimulus_texts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model: str | None = None,
    keep_encoder: bool = False,
) -> DataFrame:
    """Sync the text embedding table with the current image labels and descriptions.

    The encoder is fitted on all texts and persisted. It is refitted when they change, unless
    `keep_encoder` is set or `model` names a pretrained sentence model, in which case only new and
    changed texts are embedded. Rows for images no longer in the library are deleted.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    texts = text_search.stimulus_texts(read_table(spark, data_dir, "stimuli"))
    if not model and not (keep_encoder and WORD_VECTORS in change):
        _fit_encoder(change, texts)
    encoder = _load_encoder(change, model)
    texts = texts.withColumn("encoder", lit(encoder.name))
    if TEXT_VECTORS not in change:
        change.replace(TEXT_VECTORS, encoder.embed(texts))
        return change.commit().read(TEXT_VECTORS)

    stored = change.read(TEXT_VECTORS)
    if not lookup(stored, texts, texts.columns, "left_anti").isEmpty():
        change.replace(TEXT_VECTORS, lookup(stored, texts, texts.columns, "left_semi"))
    new_texts, n_new = materialize_with_count(
        lookup(texts, stored, texts.columns, "left_anti")
    )
    if n_new:
        change.append(TEXT_VECTORS, encoder.embed(new_texts))
    return change.commit().read(TEXT_VECTORS)


def search_stimuli_by_text(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Embed each saved search's text and find the images with the most similar text."""
    warehouse = Warehouse(spark, warehouse_dir)
    images = embed_stimulus_texts(spark, data_dir, warehouse.root, model)
    texts = read_table(spark, data_dir, "searches").selectExpr(
        "search_id", "search_text AS text"
    )
    searches = materialize(
        _load_encoder(warehouse.snapshot(), model).embed(texts.dropna())
    )
    return _with_labels(_top_k_images(searches, images, k, size=None), images)


def read_index(snapshot: Snapshot) -> vector_index.VectorIndex:
    """Read the vector index written by `search_stimuli_approx`."""
    centroids = snapshot.read("index_centres")
    depth = centroids.selectExpr("nvl(max(level), 1)").first()[0]
    return vector_index.VectorIndex(centroids, snapshot.read("index_members"), depth)


def _top_k_images(
    searches: DataFrame, images: DataFrame, k: int, size: int | None = EMBEDDING_SIZE
) -> DataFrame:
    candidate_matches = candidates(
        select_valid_vectors(searches, "search_id", size=size),
        select_valid_vectors(images, IMAGE_KEY, size=size),
        MatchCriteria(k),
    )
    return rank_matches(candidate_matches, k).selectExpr(*_RANKED)


def _with_labels(ranked_matches: DataFrame, images: DataFrame) -> DataFrame:
    return ranked_matches.join(images, IMAGE_KEY).select(
        "search_id", "match_rank", IMAGE_KEY, "label", "similarity"
    )


def _fit_encoder(change: Change, texts: DataFrame) -> None:
    """Fit and store word vectors for `texts`, unless the corpus fingerprint is unchanged."""
    fingerprint = texts.selectExpr(
        "hex(nvl(bit_xor(DISTINCT xxhash64(text)), 0))"
    ).first()[0]
    if change.recall(WORD_VECTORS) != fingerprint:
        change.replace(WORD_VECTORS, text_model.learn_word_vectors(texts))
        change.note(WORD_VECTORS, fingerprint, [WORD_VECTORS])


def _load_encoder(snapshot: Snapshot, model: str | None) -> text_search.Encoder:
    if model:
        return text_search.create_sentence_encoder(model)
    embed = partial(text_model.embed, word_vectors=snapshot.read(WORD_VECTORS))
    return text_search.Encoder(f"lsa-{snapshot.recall(WORD_VECTORS)}", embed)
