"""Data directory helpers and SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.model import FactorModel
from tastemill.operators.splits import split_by_modulo
from tastemill.schemas import GENRES, TABLES
from tastemill.session import new_scratch_path
from tastemill.sources.store import Store
from tastemill.sources.tables import stream_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), TABLES[name])


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_modulo(read_table(spark, data_dir, "ratings"))


def load_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return FactorModel(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "item_factors"),
    )


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_with_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a store and register the given tables without copying their data."""
    store = create_empty_store(spark)
    with store.commit() as commit:
        for name in table_names:
            commit.create(name, TABLES[name], adopt=table_path(data_dir, name))
    return store


SPLIT_CTE = """split AS (
    SELECT *, CASE WHEN idx > 0 AND idx % 10 = 1 THEN 'validation'
                   WHEN idx > 0 AND idx % 10 = 2 THEN 'test' ELSE 'train' END AS split_name
    FROM ratings
    WHERE idx IS NOT NULL AND userid IS NOT NULL AND itemid IS NOT NULL AND rating IS NOT NULL)"""

SCORE = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"

SCORED_CTE = f"""{SPLIT_CTE}, scored AS (
    SELECT split.*, {SCORE} AS score
    FROM split JOIN user_factors u USING (userid) JOIN item_factors i USING (itemid))"""

ALL_SCORES_CTE = f"""all_scores AS (
    SELECT userid, itemid, {SCORE} AS score FROM user_factors u, item_factors i)"""

USER_RANK = (
    "row_number() OVER (PARTITION BY userid ORDER BY score DESC, itemid)::INT AS place"
)

TOP_TEN_CTE = f"""{ALL_SCORES_CTE}, top_ten AS (
    SELECT userid, {USER_RANK}, itemid, score FROM all_scores QUALIFY place <= 10)"""

GENRES_CTE = """genres AS (
    SELECT itemid, title, flag[4:] AS genre
    FROM (UNPIVOT movies ON COLUMNS('^is_') INTO NAME flag VALUE is_set) WHERE is_set)"""

LATEST_LISTS_CTE = """newest_lists AS (
    SELECT * FROM user_lists WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY written_at DESC, doc_id DESC) = 1)"""

LISTED_ITEMS = """[CASE WHEN regexp_full_match(trim(e, ' '), '[0-9]{1,18}') THEN trim(e, ' ')::BIGINT END
    FOR e IN string_split(itemids, ',')]"""

RATING_LINES_CTE = r"""tokenized AS (
    SELECT *, regexp_extract_all(line_text, '[^ \t\v\f]+') AS t,
           row_number() OVER (ORDER BY file_name, byte_offset) AS idx,
           row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no
    FROM rating_lines), lines AS (
    SELECT file_name, line_no, idx, line_text,
           TRY_CAST(t[1] AS INT)::BIGINT AS userid, TRY_CAST(t[2] AS INT)::BIGINT AS itemid,
           TRY_CAST(t[3] AS INT) AS rating, TRY_CAST(t[4] AS BIGINT) AS ts,
           CASE WHEN len(t) = 0 THEN 'blank'
                WHEN regexp_matches(line_text, '^[ \t\v\f]') THEN 'leading_space'
                WHEN len(t) < 4 THEN 'too_few_tokens'
                WHEN NOT list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') FOR x IN t[:4]]) THEN 'not_integer'
                WHEN userid IS NULL OR itemid IS NULL OR rating IS NULL OR ts IS NULL THEN 'out_of_range'
           END AS reason
    FROM tokenized)"""

VALID_ITEM_LINES_CTE = rf"""good_item_lines AS (
    SELECT file_name, line_no, TRY_CAST(f[1] AS INT)::BIGINT AS itemid, f[2] AS title, TRY_CAST(f[3] AS BIGINT) AS ts,
           {", ".join(f"f[{n}] = '1' AS is_{genre}" for n, genre in enumerate(GENRES, 4))}
    FROM (SELECT *, string_split(line_text, '|') AS f,
                 row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no FROM item_lines)
    WHERE regexp_full_match(line_text, '[+-]?[0-9]+\|[^|]*\|[+-]?[0-9]+(\|[01]){{19}}')
      AND itemid IS NOT NULL AND ts IS NOT NULL)"""
