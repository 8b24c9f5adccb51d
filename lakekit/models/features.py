"""Encode table columns as a feature vector based on their data types.

Numeric columns and numeric arrays become numeric terms. Categorical columns, categorical arrays and free text
become tokens. The most frequent tokens each get a vocabulary index. If the vocabulary fills up, all tokens are also
hashed into buckets, so none are dropped. The transformations are written as one SQL statement, so fitting takes two
passes over the training data regardless of column count, and they are saved with the model as standard MLlib stages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lakekit.functions.columns import quoted, sql_string_literal

FEATURES_COLUMN = "_features"
TOKENS_COLUMN = "_tokens"

# NaN, infinity and values large enough to overflow a sum of squares are treated as missing.
_MAX_ABS_VALUE = "1e100D"
_WORD_PATTERN = sql_string_literal(r"[\p{L}\p{N}]+")
_CATEGORY_TYPES = (StringType, BooleanType)
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class Encoding:
    """Feature vector size limits, and whether to clamp numeric values to the training range.

    An array contributes one term for each of its first `array_entries` elements and one for the mean of all elements.
    """

    vocabulary_size: int = 1 << 16
    hashed_buckets: int = 1 << 18
    array_entries: int = 1024
    clamp: bool = False


@dataclass(frozen=True)
class FeaturePipeline:
    """Fitted stages that add the `_features` column.

    The vector starts with the numeric terms `_term_<i>`, whose source columns are listed in `term_sources`.
    The tokens follow, each formatted as `<feature index>:<value>`.
    """

    stages: list[Transformer]
    term_sources: list[str]

    def apply(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df


def term_column(index: int) -> str:
    return f"_term_{index}"


def _element_type(data_type: DataType) -> DataType:
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def is_supported_feature_type(data_type: DataType) -> bool:
    """Return whether a column of this type can be used as a feature."""
    is_numeric_or_categorical = isinstance(
        _element_type(data_type), (NumericType, *_CATEGORY_TYPES)
    )
    return is_numeric_or_categorical or isinstance(data_type, _TIME_TYPES)


def _finite_or_null_sql(value: str) -> str:
    return f"if(abs(double({value})) < {_MAX_ABS_VALUE}, double({value}), NULL)"


def _finite_elements_sql(array: str) -> str:
    return f"filter(CAST({array} AS array<double>), entry -> abs(entry) < {_MAX_ABS_VALUE})"


def _array_mean_sql(array: str) -> str:
    return f"try_divide(aggregate({_finite_elements_sql(array)}, 0D, (so_far, entry) -> so_far + entry), size({_finite_elements_sql(array)}))"


def _feature_stats_sql(field: StructField) -> str:
    name = quoted(field.name)
    row_min = row_mean = row_max = _finite_or_null_sql(name)
    width = "1"
    if isinstance(field.dataType, ArrayType):
        elements = _finite_elements_sql(name)
        row_mean = _array_mean_sql(name)
        row_min = f"array_min({elements})"
        row_max = f"array_max({elements})"
        width = f"size({name})"
    return f"struct(min({row_min}) AS least, avg({row_mean}) AS mean, max({row_max}) AS most, max({width}) AS width)"


def _numeric_terms_sql(field: StructField, stats: Row, encoding: Encoding) -> list[str]:
    """Build numeric terms imputed with the training mean, plus `asinh` copies to handle long-tailed columns."""
    if stats.mean is None:
        return []
    name = quoted(field.name)
    values = [_finite_or_null_sql(name)]
    if isinstance(field.dataType, ArrayType):
        elements = (
            _finite_or_null_sql(f"get({name}, {index})")
            for index in range(min(stats.width, encoding.array_entries))
        )
        values = [*elements, _array_mean_sql(name)]
    imputed = [f"coalesce({value}, {stats.mean!r}D)" for value in values]
    if encoding.clamp:
        imputed = [
            f"least(greatest({value}, {stats.least!r}D), {stats.most!r}D)"
            for value in imputed
        ]
    return [
        *imputed,
        *(f"asinh({value})" for value in imputed),
        f"double({values[0]} IS NULL)",
    ]


def _feature_tokens_sql(field: StructField, feature_index: int, is_text: bool) -> str:
    name = quoted(field.name)
    if is_text:
        values = f"regexp_extract_all(lower({name}), {_WORD_PATTERN}, 0)"
    elif isinstance(field.dataType, ArrayType):
        values = name
    elif isinstance(field.dataType, _TIME_TYPES):
        values = f"array(monthname({name}), dayname({name}))"
    else:
        return f"array(concat_ws(':', '{feature_index}', string({name})))"
    return f"coalesce(transform(array_distinct({values}), v -> concat_ws(':', '{feature_index}', string(v))), array())"


def fit_feature_pipeline(
    train_df: DataFrame,
    features: Sequence[str],
    text_features: Sequence[str],
    encoding: Encoding,
) -> FeaturePipeline:
    """Fit imputation values, ranges and the vocabulary on training data. The pipeline can then transform any row."""
    fields = [train_df.schema[name] for name in features]
    if unsupported_cols := [
        field.name for field in fields if not is_supported_feature_type(field.dataType)
    ]:
        raise ValueError(
            f"These columns have types that cannot be features: {unsupported_cols}"
        )
    numeric_fields = [
        field
        for field in fields
        if isinstance(_element_type(field.dataType), NumericType)
    ]
    feature_stats = (
        train_df.selectExpr(*map(_feature_stats_sql, numeric_fields)).first()
        if numeric_fields
        else []
    )
    terms = [
        (field.name, term)
        for field, stats in zip(numeric_fields, feature_stats)
        for term in _numeric_terms_sql(field, stats, encoding)
    ]
    token_exprs = [
        _feature_tokens_sql(field, index, field.name in text_features)
        for index, field in enumerate(fields)
        if field not in numeric_fields
    ]
    # MLlib rejects empty vectors, which would occur if no feature had any training values.
    terms = terms or [(features[0], "0D")]

    input_cols = [term_column(index) for index in range(len(terms))]
    select_exprs = [f"{term} AS {name}" for (_, term), name in zip(terms, input_cols)]
    if token_exprs:
        select_exprs.append(f"concat({', '.join(token_exprs)}) AS {TOKENS_COLUMN}")
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__")
    ]
    if token_exprs:
        vocab_size = encoding.vocabulary_size
        vectorizer = CountVectorizer(
            inputCol=TOKENS_COLUMN,
            outputCol="_present",
            binary=True,
            vocabSize=vocab_size,
        )
        stages.append(vectorizer.fit(stages[0].transform(train_df)))
        if len(stages[-1].vocabulary) == vocab_size:
            n_buckets = encoding.hashed_buckets
            stages.append(
                HashingTF(
                    inputCol=TOKENS_COLUMN, outputCol="_hashed", numFeatures=n_buckets
                )
            )
        input_cols += [stage.getOutputCol() for stage in stages[1:]]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COLUMN))
    return FeaturePipeline(stages, [source for source, _ in terms])
