"""DuckDB reference SQL for validating label extraction from photo paths on small tables."""

PATH_LABELS = """
SELECT file_path, pieces[-1] AS file_name, if(len(pieces) >= 3, pieces[-2], NULL) AS label
FROM (SELECT file_path, regexp_extract_all(file_path, '[^/]+') AS pieces FROM leaf_files)
"""
