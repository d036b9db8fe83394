"""Course vector, vector store and similarity-search jobs; each takes ``(spark, tables_dir)``.

Folders that a job writes (feature files, vectors, stores) are new folders
under the session's shared checkpoint folder unless a path is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import course_id
from ..functions.vectors import unit_vector
from ..operators import course as C
from ..operators import embed as EM
from ..operators import search as SE
from ..operators.scale import minmax_scale
from ..operators.store import VectorStore
from ..operators.vector_index import VectorIndex
from ..schemas import CK, COURSE_FEATURE_COLUMNS
from ..session import new_scratch_path
from ..sources import roundtrip as RT
from .common import reusable
from .course_jobs import load_course_features


def _numeric_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minmax_scale(load_course_features(spark, tables_dir, reuse=True))


def _course_topk(vectors: DataFrame, k: int, vector: str) -> DataFrame:
    """Exact top ``k`` courses per course, ties by course_id: (query_id, rank, course_id, score)."""
    keyed = vectors.select(course_id().alias("course_id"), F.col(vector).alias("vector"))
    ranked = reusable(vectors.sparkSession, C.rank_rows(keyed, ["course_id"], out="id"))
    hits = SE.block_topk(ranked.select("id", "vector"), ranked.select("id", "vector"), k)
    ids = ranked.select("id", "course_id")
    return (hits.join(ids.select(F.col("id").alias("query_id"),
                                 F.col("course_id").alias("q")), "query_id")
            .join(ids.select(F.col("id").alias("cand_id"), "course_id"), "cand_id")
            .select(F.col("q").alias("query_id"), "rank", "course_id", "score"))


# ---- embeddings table --------------------------------------------------------------------

def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def run_l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _embeddings(spark, tables_dir)
    return e.select("vec_id", unit_vector("embedding", "float").alias("unit"))


def run_embedding_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, width and min, max, mean and population deviation over all vector cells."""
    e = _embeddings(spark, tables_dir)
    shape = e.agg(F.count(F.lit(1)).alias("rows"),
                  F.max(F.size("embedding")).cast("int").alias("width"))
    cells = (e.select(F.explode("embedding").alias("x")).where(F.col("x").isNotNull())
             .agg(F.min(F.col("x").cast("double")).alias("min_value"),
                  F.max(F.col("x").cast("double")).alias("max_value"),
                  F.avg(F.col("x").cast("double")).alias("mean_value"),
                  F.stddev_pop(F.col("x").cast("double")).alias("std_value")))
    a, b = shape.first(), cells.first()
    schema = ("rows bigint, width int, min_value double, max_value double, mean_value double, "
              "std_value double")
    return spark.createDataFrame([(a["rows"], a["width"], b["min_value"], b["max_value"],
                                   b["mean_value"], b["std_value"])], schema)


def run_cosine_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.cosine_topk(_embeddings(spark, tables_dir), None, 5)


def run_indexed_vector_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stored vectors nearest the first one, from a saved index that is loaded again."""
    store, path = _embeddings(spark, tables_dir), new_scratch_path(spark, "vector-index")
    VectorIndex.build(store, path)
    first = store.agg(F.min("vec_id")).first()[0]
    return VectorIndex.load(spark, path).search(SE.vector_of(store, "vec_id", first, "embedding"), 5)


def run_all_pairs_vector_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.all_pairs_topk(_embeddings(spark, tables_dir), 5)


def run_approx_vector_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.approx_all_pairs_topk(_embeddings(spark, tables_dir), 5)


# ---- course vectors ----------------------------------------------------------------------

def run_minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _numeric_vectors(spark, tables_dir)


def run_text_embed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EM.text_embed(load_course_features(spark, tables_dir, reuse=True))


def run_vector_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = load_course_features(spark, tables_dir, reuse=True)
    return EM.vector_concat(EM.text_embed(features), minmax_scale(features))


def run_hybrid_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EM.hybrid_embedding(load_course_features(spark, tables_dir, reuse=True))


def run_embedding_lookup(spark: SparkSession, tables_dir: str, module: str | None = None,
                         presentation: str | None = None) -> DataFrame:
    """The raw vector of one course (by default the course that sorts first)."""
    features = load_course_features(spark, tables_dir, reuse=True)
    if module is None or presentation is None:
        module, presentation = C.first_course(features)
    return EM.embedding_lookup(EM.hybrid_embedding(features), module, presentation)


def build_course_vectors(spark: SparkSession, features: DataFrame,
                         out_dir: str | None = None) -> DataFrame:
    """Course features to CSV and 394-wide course vectors to Parquet; returns the saved vectors."""
    out_dir = out_dir or new_scratch_path(spark, "course-vectors")
    # One file: the table has one row per course presentation.
    RT.csv_roundtrip(spark, features.coalesce(1), f"{out_dir}/course_features")
    vectors = EM.hybrid_embedding(features).select(
        *CK, course_id().alias("course_id"), "vector")
    vectors.write.mode("overwrite").parquet(f"{out_dir}/course_vectors")
    return spark.read.parquet(f"{out_dir}/course_vectors")


def run_build_course_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_course_vectors(spark, load_course_features(spark, tables_dir, reuse=True))


def _require_same_hits(built: DataFrame, reloaded: DataFrame) -> None:
    a, b = (hits.select("query_id", "rank", "course_id", F.round("score", 12)) for hits in (built, reloaded))
    if not (a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()):
        raise RuntimeError("the reloaded store answers searches differently")


def vector_store_build(spark: SparkSession, tables_dir: str,
                       store_dir: str | None = None, verify: bool = True) -> DataFrame:
    """Build the store from the course vectors, save it, reload it and (with ``verify``)
    check that the reloaded store answers searches as the built one did."""
    features = load_course_features(spark, tables_dir, reuse=True)
    store = VectorStore.build(build_course_vectors(spark, features), features)
    store_dir = store_dir or new_scratch_path(spark, "vector-store")
    store.save(store_dir)
    loaded = VectorStore.load(spark.newSession(), store_dir)
    if verify:
        _require_same_hits(*[reusable(spark, _course_topk(s.frame, 5, "vector")) for s in (store, loaded)])
    return loaded.frame


def run_vector_store_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_store_build(spark, tables_dir)


def run_vector_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store of scaled-measure vectors, saved and reloaded in a new session, then searched."""
    features = load_course_features(spark, tables_dir, reuse=True)
    store = VectorStore.build(minmax_scale(features).withColumnRenamed("numeric", "vector"),
                              features)
    path = new_scratch_path(spark, "vector-store")
    store.save(path)
    loaded = VectorStore.load(spark.newSession(), path)
    hits = reusable(spark, _course_topk(loaded.frame, 5, "vector"))
    _require_same_hits(reusable(spark, _course_topk(store.frame, 5, "vector")), hits)
    return hits


def run_similar_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five courses nearest the first course, three nearest the first high-dropout course."""
    store = reusable(spark, vector_store_build(spark, tables_dir, verify=False))
    first = store.agg(F.min("course_id")).first()[0]
    high = store.where(F.col("dropout_rate") > F.lit(0.3)).agg(F.min("course_id")).first()[0]
    attrs = store.select("course_id", "num_students", "dropout_rate", "avg_dropout_day",
                         "avg_score")
    parts = []
    for name, qid, k in (("first", first, 5), ("high_dropout", high, 3)):
        if qid is None:
            continue
        q = SE.vector_of(store, "course_id", qid, "vector")
        hits = SE.topk_for_vector(store, q, k, "course_id", "vector")
        parts.append(hits.select(F.lit(name).alias("query"), F.lit(qid).alias("query_id"),
                                 "rank", "course_id", "score"))
    if not parts:
        raise ValueError("the store is empty")
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.join(attrs, "course_id").select("query", "query_id", "rank", "course_id",
                                               "score", "num_students", "dropout_rate",
                                               "avg_dropout_day", "avg_score")


def run_similar_courses_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _course_topk(_numeric_vectors(spark, tables_dir), 5, "numeric")


def run_join_hits_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = load_course_features(spark, tables_dir, reuse=True)
    hits = _course_topk(minmax_scale(features), 5, "numeric")
    attrs = features.select(course_id().alias("course_id"), "num_students", "dropout_rate",
                            "avg_dropout_day", "avg_score")
    return hits.join(attrs, "course_id").select("query_id", "rank", "course_id", "score",
                                                "num_students", "dropout_rate",
                                                "avg_dropout_day", "avg_score")


# ---- file round trips ----------------------------------------------------------------------

def run_features_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = load_course_features(spark, tables_dir, reuse=True).select(*COURSE_FEATURE_COLUMNS)
    return RT.csv_roundtrip(spark, features, new_scratch_path(spark, "features-csv"))


def run_vectors_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.parquet_roundtrip(spark, _numeric_vectors(spark, tables_dir),
                                new_scratch_path(spark, "vectors-parquet"))


def run_metadata_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = C.with_course_id(load_course_features(spark, tables_dir, reuse=True))
    return RT.parquet_roundtrip(spark, features, new_scratch_path(spark, "metadata-parquet"),
                                compression="snappy")


def run_id_mapping_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapping = C.dense_ordinals(load_course_features(spark, tables_dir, reuse=True))
    return RT.json_roundtrip(spark, mapping, new_scratch_path(spark, "id-mapping"),
                             "ordinal bigint, course_id string")



# ---- reference SQL (DuckDB) ----------------------------------------------------------------

def _course_sql():
    from ..operators.course import COURSE_FEATURES_SQL
    from ..operators.scale import minmax_scale_sql
    return COURSE_FEATURES_SQL, minmax_scale_sql(COURSE_FEATURES_SQL)


_FEATURES_SQL, MINMAX_SCALE_SQL = _course_sql()
VECTORS_ROUNDTRIP_SQL = MINMAX_SCALE_SQL
SIMILAR_COURSES_NUMERIC_SQL = (
    "SELECT query_id, rank, course_id, score FROM ("
    + SE.topk_sql(f"SELECT code_module || '-' || code_presentation AS course_id, numeric AS v "
                  f"FROM ({MINMAX_SCALE_SQL}) m", "course_id", 5) + ") t")
JOIN_HITS_METADATA_SQL = f"""
SELECT h.query_id, h.rank, h.course_id, h.score, f.num_students, f.dropout_rate,
       f.avg_dropout_day, f.avg_score
FROM ({SIMILAR_COURSES_NUMERIC_SQL}) h
JOIN (SELECT code_module || '-' || code_presentation AS course_id, * FROM ({_FEATURES_SQL}) x) f
  USING (course_id)
"""
FEATURES_CSV_ROUNDTRIP_SQL = _FEATURES_SQL
METADATA_PARQUET_ROUNDTRIP_SQL = (
    f"SELECT code_module || '-' || code_presentation AS course_id, * FROM ({_FEATURES_SQL}) f")
COURSE_INFO_LOOKUP_SQL = (
    f"SELECT code_module || '-' || code_presentation AS course_id, * FROM ({_FEATURES_SQL}) f "
    "ORDER BY code_module, code_presentation LIMIT 1")
L2_NORMALIZE_SQL = """
SELECT vec_id,
       CASE WHEN embedding IS NULL OR len(list_filter(embedding, lambda x: x IS NULL)) > 0 THEN NULL
            WHEN nrm > 0 THEN list_transform(embedding, lambda x: CAST(CAST(x AS DOUBLE) / nrm AS FLOAT))
            ELSE list_transform(embedding, lambda x: CAST(0 AS FLOAT)) END AS unit
FROM (SELECT *, sqrt(list_sum(list_transform(embedding,
                                             lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS nrm
      FROM embeddings) e
"""
EMBEDDING_STATS_SQL = """
SELECT (SELECT count(*) FROM embeddings)::BIGINT AS rows,
       (SELECT max(len(embedding)) FROM embeddings)::INTEGER AS width,
       min(x)::DOUBLE AS min_value, max(x)::DOUBLE AS max_value, avg(x)::DOUBLE AS mean_value,
       stddev_pop(x)::DOUBLE AS std_value
FROM (SELECT CAST(unnest(embedding) AS DOUBLE) AS x FROM embeddings) c
WHERE x IS NOT NULL
"""


def main(argv: list[str] | None = None) -> None:
    """Command line: build course vectors, build the store, or show similar courses."""
    import argparse

    from ..session import build_session
    parser = argparse.ArgumentParser(description="Course vectors and similar courses.")
    parser.add_argument("step", choices=["vectors", "store", "similar"])
    parser.add_argument("--tables", required=True, help="folder with the learning tables")
    parser.add_argument("--out", default=None, help="output folder (shared file system)")
    args = parser.parse_args(argv)
    spark = build_session("course-vectors")
    if args.step == "vectors":
        build_course_vectors(spark, load_course_features(spark, args.tables, reuse=True), args.out).show(truncate=80)
    elif args.step == "store":
        vector_store_build(spark, args.tables, args.out).drop("vector").show(truncate=False)
    else:
        run_similar_courses(spark, args.tables).show(truncate=False)


if __name__ == "__main__":
    main()
