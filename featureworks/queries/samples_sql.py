"""DuckDB reference SQL for sample preparation, used to validate results on small tables."""

_SAMPLE_HASH = "('0x' || md5('42:' || sample_id)[:8])::BIGINT"

SAMPLE_STATUS = """
SELECT sample_id, label, len(features)::INT AS n_features,
       CASE WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 144 THEN 'wrong_width'
            WHEN len(list_filter(features, lambda value: isfinite(value))) < 144 THEN 'not_finite'
            WHEN label IS NULL THEN 'unlabelled'
            ELSE 'ok' END AS status
FROM leaf_samples
"""

DATASET_SHAPE = """
SELECT count(*) AS n_samples, count(label) AS n_labelled, count(features) AS n_vectors,
       min(len(features))::INT AS min_width, max(len(features))::INT AS max_width,
       coalesce(sum(len(features)), 0)::BIGINT AS n_values,
       n_samples > 0 AND n_vectors = n_samples AND min_width = max_width AS is_rectangular
FROM leaf_samples
"""

LABEL_CODES = """
SELECT sample_id, label, if(label IS NULL, NULL, dense_rank() OVER (ORDER BY label NULLS LAST) - 1)::INT AS label_index
FROM leaf_samples
"""

FEATURE_SEQUENCES = """
SELECT sample_id, label, list_transform(features, lambda value: [value]) AS feature_steps
FROM leaf_samples WHERE len(features) = 144
"""

HOLDOUT_SPLIT = f"""
SELECT sample_id, label,
       if(row_number() OVER (ORDER BY {_SAMPLE_HASH}, sample_id) <= (3 * count(*) OVER () + 9) // 10, 'test', 'train')
           AS split_name
FROM ({SAMPLE_STATUS}) WHERE status = 'ok'
"""

STRATIFIED_FOLDS = f"""
SELECT sample_id, label, ((row_number() OVER (ORDER BY label, {_SAMPLE_HASH}, sample_id) - 1) % 10)::INT AS fold
FROM ({HOLDOUT_SPLIT}) WHERE split_name = 'train'
"""

PLAIN_FOLDS = f"""
SELECT sample_id, label, ((row_number() OVER (ORDER BY {_SAMPLE_HASH}, sample_id) - 1) % 10)::INT AS fold
FROM ({HOLDOUT_SPLIT}) WHERE split_name = 'train'
"""
