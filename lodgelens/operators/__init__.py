"""DataFrame -> DataFrame building blocks."""

from lodgelens.operators.relational import (
    count_non_null, count_rows, count_where, drop_columns, join_on, join_using,
    require_columns, select_columns,
)
from lodgelens.operators.stats import (
    bounds_of, column_bounds, column_profile, least_squares_2, pearson, pearson_column, scatter_density,
)
from lodgelens.operators.scaling import (
    assemble_vector, min_max_column, min_max_scale, vector_element,
)
from lodgelens.operators.ranking import (
    best_per_group, rank_within, rank_within_window, sort_desc, top_per_group, top_rows,
)
from lodgelens.operators.sentiment import (
    apply_text_scorer, python_lexicon_scorer, sentiment_label, sentiment_polarity, tokens,
)
from lodgelens.operators.dedup import latest_per_key, one_row_per_key

__all__ = [
    "count_non_null", "count_rows", "count_where", "drop_columns", "join_on", "join_using",
    "require_columns", "select_columns", "bounds_of", "column_bounds", "column_profile", "least_squares_2",
    "pearson", "pearson_column", "scatter_density", "assemble_vector", "min_max_column",
    "min_max_scale", "vector_element", "best_per_group", "rank_within", "rank_within_window",
    "sort_desc", "top_per_group", "top_rows", "apply_text_scorer", "python_lexicon_scorer",
    "sentiment_label", "sentiment_polarity", "tokens", "latest_per_key", "one_row_per_key",
]
