"""Column expressions shared by the jobs."""

from epiweave.functions.columns import (
    strip,
    clean_name,
    sanitize_rank,
    is_blank,
    parse_count,
    parse_iso_date,
    parse_bulletin_date,
    parse_thousands,
    na_to_null,
    vertex_id,
)
