"""Labels for how strongly one series responds to another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from econpanel.functions.numeric import col_of

# Response bands of a growth ratio, in the order they are tested.
OPPOSITE = "opposite"
SLOWER = "slower"
EQUAL = "equal"
FASTER = "faster"
BANDS = (OPPOSITE, SLOWER, EQUAL, FASTER)


def response_band(ratio: Column | str) -> Column:
    """``opposite`` below 0, ``slower`` in [0, 1), ``equal`` at 1, ``faster`` above 1; NULL stays NULL.

    When both series fall, ``faster`` means the response fell faster than the driver.
    """
    r = col_of(ratio)
    return (
        F.when(r < 0, F.lit(OPPOSITE))
        .when(r < 1, F.lit(SLOWER))
        .when(r == 1, F.lit(EQUAL))
        .when(r > 1, F.lit(FASTER))
    )
