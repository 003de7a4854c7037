"""Model features derived from context columns. Values outside their plausible range are set to null."""


def _null_outside_range_sql(column: str, lower_bound: float, upper_bound: float) -> str:
    return (
        f"CASE WHEN {column} BETWEEN {lower_bound} AND {upper_bound} THEN {column} END"
    )


# Population, density and GDP per capita span orders of magnitude, so they are log-transformed.
PLACE_FEATURES = (
    *(
        f"ln({_null_outside_range_sql(column, 1e-6, 1e15)})"
        for column in ("population", "density", "gdp_per_head")
    ),
    _null_outside_range_sql("farming_share", 0, 100),
    _null_outside_range_sql("socio_level", 0, 10),
)

RESULT_FEATURES = (
    "prior_rate",
    _null_outside_range_sql("prior_index", 0, 10),
    *PLACE_FEATURES,
)
