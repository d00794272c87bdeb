"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha1,
    sha2,
    substring_index,
    when,
)

from scorehall.llm import (
    bpe,
    chat,
    collocations,
    embedding_dedup,
    language,
    minhash,
    packing,
    quality,
    search,
    sharding,
    subwords,
    toxicity,
    warc,
)
from scorehall.sources.scratch import create_scratch_folder

N_SHARDS = 40
# Storage overhead per document, excluding its text.
_ROW_OVERHEAD_BYTES = 16
_BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its size and text checksum after sharding."""
    sharded = sharding.shard_rows(read_table(spark, folder, "documents"), N_SHARDS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the `held_out` quarter's labels from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    is_held_out = _is_in_fold(2, of=4)
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine similarity >= 0.9) and connected component."""
    return embedding_dedup.link_embeddings(read_table(spark, folder, "embeddings"))


EMBEDDING_LINKS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS partner FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT reach.vec_id, partner FROM reach JOIN links ON links.vec_id = reached)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, whether they alone reject it, and its final `kept` flag."""
    evaluated = quality.evaluate_quality(
        read_table(spark, folder, "documents"), measures=_BASE_MEASURES
    )
    base_failed = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed"
    return evaluated.selectExpr("doc_id", *_BASE_MEASURES, base_failed, "kept")


DOCUMENT_QUALITY_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
each_word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM each_word),
covered AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place
    FROM (FROM windows WHERE len(passage) = 8
        QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id),
top_words AS (
    SELECT doc_id, max(n) AS n
    FROM (SELECT doc_id, count(*) AS n FROM each_word GROUP BY doc_id, word) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 100 * top_words.n <= 30 * n_words
        AND 100 * len(list_filter(words, lambda word, i: word = words[i - 1])) <= 30 * n_words
        AND 100 * n_symbols <= 25 * n_words
        AND 2 * length(regexp_replace(body, '[^0-9]', '', 'g')) <= word_chars
        AND 2 * len(list_filter(words,
            lambda word: regexp_full_match(word, '[^a-z]*[A-Z][^a-z]*'))) <= n_words
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words AS kept
FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN top_words USING (doc_id)
"""


def conversation_digests(
    spark: SparkSession, folder: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations and any `extra_turns`, then parse them back and compute digests."""
    columns = ["conv_id", "turn", "role", "text"]
    turns = read_table(spark, folder, "conversations").select(columns)
    if extra_turns is not None:
        turns = turns.union(extra_turns.select(columns))
    return chat.digest_conversations(chat.format_chats(turns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata.

    For response records, size and digest are computed from the payload. Revisit records have no
    payload, so they report the referenced payload's size and digest from their headers.
    """
    warc_folder = create_scratch_folder(spark, "archives")
    warc.write_warc(read_table(spark, folder, "pages"), warc_folder)
    is_revisit = col("record_type") == "revisit"
    declared_size = regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = substring_index("payload_digest", ":", -1)
    return warc.read_warc(spark, warc_folder).select(
        "page_id",
        when(is_revisit, declared_size)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', latest, NULL) AS refers_to
FROM payloads
"""


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as subword ids with 10% merge dropout and flag lossless round trips."""
    decoded = subwords.decode_pieces(
        subwords.encode_pieces(read_table(spark, folder, "documents"))
    )
    return decoded.select(
        "doc_id",
        "piece_ids",
        array_size("piece_ids").cast("bigint").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("is_lossless"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep from each cluster."""
    return minhash.near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = search.build_index(read_table(spark, folder, "documents"))
    return search.search(index, read_table(spark, folder, "benchmark"))


_LOWERED_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERM_SQL = rf"""unnest(
    regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""
BENCHMARK_MATCHES_SQL = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERM_SQL} AS term FROM documents) GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings),
norms AS (
    SELECT doc_id, 50 + 50 * sum(tf) * n_docs // n_terms AS m
    FROM postings, corpus GROUP BY doc_id, n_docs, n_terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_docs),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM_SQL} AS term FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded text."""
    decoded = bpe.decode_ids(bpe.encode_texts(read_table(spark, folder, "documents")))
    digests = (
        sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 collocations of two to four words for each language."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))


LANGUAGE_COLLOCATIONS_SQL = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERED_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS a
    FROM (
        SELECT lang, unnest(list_transform(
            range(len(words) - size + 1), lambda skip: words[skip + 1:skip + size])) AS words
        FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL HAVING a >= 30),
inside AS (
    SELECT lang, words[low:high] AS words, max(a) AS strongest
    FROM counts, range(1, 5) AS lows(low), range(1, 5) AS highs(high)
    WHERE low < high AND high <= len(words) AND high - low + 1 < len(words) GROUP BY ALL),
cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.a, head.a AS l,
        tail.a AS r, (2000000::HUGEINT * whole.a // (l + r))::BIGINT AS score
    FROM (FROM counts LEFT JOIN inside USING (lang, words)) AS whole
    JOIN range(1, 4) AS places(k) ON k < len(whole.words)
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    WHERE 100 * coalesce(strongest, 0) < 80 * whole.a
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of equal-sized folds."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
