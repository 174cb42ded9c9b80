"""Reading stored reverse-geocoder responses."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

REGION_TYPE = "administrative_area_level_1"

RESULT_TYPE = "struct<types:array<string>,address_components:array<struct<long_name:string>>>"


def parse_response(c: str | Column) -> Column:
    """The response as an array of results; NULL unless the whole text is a well-formed JSON array.

    An element that is not a result (a number, say) is a NULL in the array. A text in which an object
    names a key twice is not well-formed, as it does not say which value holds.
    """
    c = F.col(c) if isinstance(c, str) else c
    # The parser ignores text after a value. Parsed within brackets and before a number that the text
    # cannot foresee, a response with more than its array in it loses that number or moves it.
    end = F.xxhash64(c)
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), end.cast("string"), F.lit("]"))), "$", "array<variant>")
    intact = (F.size(whole) == 2) & (F.try_variant_get(F.get(whole, 1), "$", "bigint") == end)
    elements = F.try_variant_get(F.when(intact, F.get(whole, 0)), "$", "array<variant>")
    return F.transform(elements, lambda e: F.try_variant_get(e, "$", RESULT_TYPE))


def is_region_result(r: Column) -> Column:
    """A result naming a first-level region: more than one type, the first being the region type."""
    return F.coalesce((F.size(r["types"]) > 1) & (F.get(r["types"], 0) == F.lit(REGION_TYPE)), F.lit(False))


def result_region(r: Column) -> Column:
    """``long_name`` of the result's first address component, exactly as stored."""
    return F.get(r["address_components"], 0)["long_name"]


def response_problem(c: str | Column) -> Column:
    """``'missing'`` for NULL, ``'malformed'`` for text that is not a JSON array, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit("missing")).when(parse_response(c).isNull(), F.lit("malformed"))


def composed(c: str | Column) -> Column:
    """The text in Unicode's composed form (NFC), for which Spark has no function."""
    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize(c)
