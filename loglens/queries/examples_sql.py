"""DuckDB reference SQL for the queries in `examples` whose results do not depend on randomness."""

from loglens.queries.shared_sql import (
    UNPIVOTED_FEATURES,
    NUMBER_SUMMARY,
    PROXY_LABEL,
    RAW_FEATURES,
    auc_metrics_sql,
    histogram_sql,
)
from loglens.schema import MODEL_FEATURES, POINT_FEATURES

PROXY_LABELS = f"SELECT row_id, {PROXY_LABEL} AS label_proxy FROM raw_logs"

PROXY_AGREEMENT = f"""
SELECT
    verdict, label_proxy, count(row_id) AS "count",
    count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY verdict), 0) AS "share"
FROM (
    SELECT verdict, unnest([0, 1]) AS label_proxy
    FROM (SELECT unnest(['attack', 'harmless', 'unreviewed']) AS verdict)
)
LEFT JOIN (
    SELECT
        row_id, {PROXY_LABEL} AS label_proxy,
        CASE is_attack WHEN 1 THEN 'attack' WHEN 0 THEN 'harmless' ELSE 'unreviewed' END AS verdict
    FROM raw_logs
) USING (verdict, label_proxy)
GROUP BY verdict, label_proxy
"""

FEATURE_MATRIX = f"""
SELECT row_id, is_attack AS label, [{", ".join(MODEL_FEATURES)}]::DOUBLE[] AS features
FROM {RAW_FEATURES}
"""

SPLIT_SIZES = """
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (is_attack = 1) AS p, (count(*) + 3) // 4 AS t
    FROM raw_logs
),
quotas AS (SELECT *, t * p // n + (2 * (t * p % n) > n)::INTEGER AS tp FROM sizes WHERE n > 0)
SELECT split, n_rows, n_rows - positives AS negatives, positives
FROM (
    SELECT unnest(['train', 'test']) AS split, unnest([n - t, t]) AS n_rows,
        unnest([p - tp, tp]) AS positives
    FROM quotas
)
WHERE n_rows > 0
"""

BALANCED_WEIGHTS = """
SELECT
    row_id, label, count(*) OVER ()
        / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM (SELECT row_id, coalesce(is_attack, 0) AS label FROM raw_logs)
"""

_IMPUTED_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({f}) THEN {f} ELSE 0 END AS {f}" for f in POINT_FEATURES
)
_SCALED_COLUMNS = ", ".join(f"""({name} - (SELECT avg({name}) FROM training)) / (
        SELECT CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END FROM training
    ) AS z{index}""" for index, name in enumerate(POINT_FEATURES))

STANDARDIZED_POINTS = f"""
WITH filled AS (SELECT point_id, label, {_IMPUTED_COLUMNS} FROM labelled_points),
training AS (SELECT * FROM filled WHERE label IN (0, 1))
SELECT point_id, label, {_SCALED_COLUMNS} FROM filled
"""

FEATURES_BY_LABEL = f"""
SELECT feature, is_attack AS label, {NUMBER_SUMMARY}
FROM {UNPIVOTED_FEATURES} GROUP BY feature, is_attack
"""

FEATURE_HISTOGRAMS = f"SELECT * FROM {histogram_sql(UNPIVOTED_FEATURES)}"

_FEATURES_AS_SCORES = f"""(
    SELECT
        feature, value AS score, unnest(['is_attack', 'label_proxy']) AS label_name,
        unnest([is_attack, label_proxy]) AS label
    FROM {UNPIVOTED_FEATURES}
)"""

FEATURE_RANKING = f"""
SELECT label_name, feature, roc_auc, row_number() OVER (
    PARTITION BY label_name ORDER BY round(abs(roc_auc - 0.5), 13) DESC NULLS LAST, feature
)::INTEGER AS "position"
FROM {auc_metrics_sql(_FEATURES_AS_SCORES, "label_name, feature")}
"""
