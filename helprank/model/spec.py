"""The feature spec: which inputs the model takes and how each is encoded.

Numbers feed the deep side. Every categorical feature gives the wide side one slot per code and the
deep side an embedding. Crosses of categorical features feed the wide side only. Ids feed nothing, so
the model can score users and requests that it has never seen.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column

from helprank.functions.encoding import NO_CODE, hash_code, range_code, vocabulary_code
from helprank.schemas import REQUEST_ID, USER_ID

# The eighteen districts of Hong Kong and the two genders, in the order of their codes.
DISTRICTS = (
    "Islands",
    "Kwai Tsing",
    "North",
    "Sai Kung",
    "Sha Tin",
    "Tai Po",
    "Tsuen Wan",
    "Tuen Mun",
    "Yuen Long",
    "Kowloon City",
    "Kwun Tong",
    "Sham Shui Po",
    "Wong Tai Sin",
    "Yau Tsim Mong",
    "Central and Western",
    "Eastern",
    "Southern",
    "Wan Chai",
)
GENDERS = ("Male", "Female")


@dataclass(frozen=True)
class Input:
    """A column that the model reads, its SQL type, and the side (`USER` or `REQUEST`) that has it."""

    name: str
    kind: str
    side: str


@dataclass(frozen=True)
class Feature:
    """Something with `size` codes, counted from 0, which are held in `column`."""

    name: str

    @property
    def column(self) -> str:
        return f"{self.name}_code"


@dataclass(frozen=True)
class Vocabulary(Feature):
    """A text input coded by its position in a list."""

    words: tuple[str, ...]
    width: int
    missing_code = NO_CODE

    @property
    def size(self) -> int:
        return len(self.words)

    def encode(self, value: Column) -> Column:
        return vocabulary_code(value, self.words)


@dataclass(frozen=True)
class Hashed(Feature):
    """A text input coded by a hash of the whole text: MD5 or, if `fingerprinted`, the one that Keras uses."""

    size: int
    width: int
    fingerprinted: bool = False
    missing_code = NO_CODE

    def encode(self, value: Column) -> Column:
        return hash_code(value, self.size, self.fingerprinted)


@dataclass(frozen=True)
class Ranges(Feature):
    """A numeric input coded by the range that it falls in; a range includes its lower boundary."""

    boundaries: tuple[float, ...]
    width: int

    @property
    def size(self) -> int:
        return len(self.boundaries) + 1

    @property
    def missing_code(self) -> int:
        return bisect_right(self.boundaries, 0)

    def encode(self, value: Column) -> Column:
        return range_code(value, self.boundaries)


@dataclass(frozen=True)
class Cross(Feature):
    """A hashed combination of categorical features. It has no code if one of their texts is empty."""

    parts: tuple[str, ...]
    size: int
    fingerprinted: bool = False


Categorical = Vocabulary | Hashed | Ranges


@dataclass(frozen=True)
class FeatureSpec:
    """Inputs and features. A number or a categorical feature is named after the input that it reads."""

    inputs: tuple[Input, ...]
    numbers: tuple[str, ...]
    categoricals: tuple[Categorical, ...]
    crosses: tuple[Cross, ...] = ()

    def __post_init__(self) -> None:
        names = [feature.name for feature in self.features]
        if len(set(names)) < len(names):
            raise ValueError(f"feature names must be distinct: {names}")
        texts = {item.name for item in self.inputs if item.kind == "string"}
        numbers = {item.name for item in self.inputs} - texts
        ranged = {
            feature.name for feature in self.categoricals if isinstance(feature, Ranges)
        }
        coded = {feature.name for feature in self.categoricals}
        if unknown := ({*self.numbers, *ranged} - numbers) | (coded - ranged - texts):
            raise ValueError(f"no input of a fitting type for {sorted(unknown)}")
        for cross in self.crosses:
            if unknown := set(cross.parts) - coded:
                raise ValueError(
                    f"cross {cross.name!r} names undefined features {sorted(unknown)}"
                )

    @property
    def features(self) -> tuple[Categorical | Cross, ...]:
        """Everything that has a code, in the order of the wide slots."""
        return self.categoricals + self.crosses

    @property
    def first_slots(self) -> dict[str, int]:
        starts = accumulate((feature.size for feature in self.features), initial=0)
        return {feature.name: start for feature, start in zip(self.features, starts)}

    @property
    def slot_count(self) -> int:
        return sum(feature.size for feature in self.features)

    @property
    def deep_spans(self) -> dict[str, slice]:
        """Where each embedding lies in the deep input, which starts with the numbers."""
        starts = accumulate(
            (feature.width for feature in self.categoricals), initial=len(self.numbers)
        )
        return {
            item.name: slice(start, start + item.width)
            for item, start in zip(self.categoricals, starts)
        }

    @property
    def deep_width(self) -> int:
        return len(self.numbers) + sum(feature.width for feature in self.categoricals)

    @property
    def model_columns(self) -> list[str]:
        """The columns of an encoded pair that decide its score."""
        return [*self.numbers, *(feature.column for feature in self.features)]

    @property
    def blank_flags(self) -> dict[str, str]:
        """For each crossed text, the column that tells an empty text from an unknown word."""
        crossed = {part for cross in self.crosses for part in cross.parts}
        texts = (item.name for item in self.inputs if item.kind == "string")
        return {name: f"{name}_blank" for name in texts if name in crossed}

    @property
    def encoding(self) -> "FeatureSpec":
        """The spec apart from its widths and crosses. Specs that agree in this give every input the same code."""
        return replace(self.with_widths(1), crosses=())

    def inputs_of(self, side: str) -> list[Input]:
        return [item for item in self.inputs if item.side == side]

    def categoricals_of(self, side: str) -> list[Categorical]:
        names = {item.name for item in self.inputs_of(side)}
        return [feature for feature in self.categoricals if feature.name in names]

    def hashed_of(self, side: str) -> list[Hashed]:
        return [
            feature
            for feature in self.categoricals_of(side)
            if isinstance(feature, Hashed)
        ]

    def missing_values(self, *inputs: Input) -> dict[str, float | int | bool]:
        """The encoded columns that come from these inputs, with their values for a missing input."""
        names = {item.name for item in inputs}
        return {
            **{name: 0.0 for name in self.numbers if name in names},
            **{
                item.column: item.missing_code
                for item in self.categoricals
                if item.name in names
            },
            **{flag: True for name, flag in self.blank_flags.items() if name in names},
        }

    def side_columns(self, side: str) -> list[str]:
        """The encoded columns of a user or a request. Rows that agree in them score alike."""
        return list(self.missing_values(*self.inputs_of(side)))

    def crossed_columns(self, side: str) -> list[str]:
        """Those of `side_columns` that a cross reads."""
        read = {column for cross in self.crosses for column in self.columns_of(cross)}
        return [column for column in self.side_columns(side) if column in read]

    def columns_of(self, cross: Cross) -> list[str]:
        """The columns that a cross reads: the code of each part, then the blank flags."""
        flags = self.blank_flags
        return [f"{part}_code" for part in cross.parts] + [
            flags[part] for part in cross.parts if part in flags
        ]

    def sizes_of(self, cross: Cross) -> list[int]:
        sizes = {feature.name: feature.size for feature in self.categoricals}
        return [sizes[part] for part in cross.parts]

    def with_crosses(self, *crosses: Cross) -> "FeatureSpec":
        return replace(self, crosses=self.crosses + crosses)

    def with_widths(self, widths: int | Mapping[str, int]) -> "FeatureSpec":
        """The spec with other embedding widths: one for all features, or some by name."""
        if isinstance(widths, int):
            widths = {feature.name: widths for feature in self.categoricals}
        resized = (
            replace(item, width=widths.get(item.name, item.width))
            for item in self.categoricals
        )
        return replace(self, categoricals=tuple(resized))

    def with_fingerprints(self) -> "FeatureSpec":
        """The spec with every text and cross hashed as in a model that was trained in Keras."""

        def rehashed(features: Sequence[Feature]) -> tuple:
            return tuple(
                (
                    replace(item, fingerprinted=True)
                    if isinstance(item, Hashed | Cross)
                    else item
                )
                for item in features
            )

        return replace(
            self,
            categoricals=rehashed(self.categoricals),
            crosses=rehashed(self.crosses),
        )

    def to_dict(self) -> dict:
        tagged = [
            {"encoder": type(feature).__name__, **asdict(feature)}
            for feature in self.categoricals
        ]
        return {**asdict(self), "categoricals": tagged}

    @classmethod
    def from_dict(cls, saved: Mapping) -> "FeatureSpec":
        encoders = {
            encoder.__name__: encoder for encoder in (Vocabulary, Hashed, Ranges)
        }

        def restore(kind: type, fields: Mapping) -> object:
            values = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in fields.items()
            }
            values.pop("encoder", None)
            return kind(**values)

        return cls(
            inputs=tuple(restore(Input, fields) for fields in saved["inputs"]),
            numbers=tuple(saved["numbers"]),
            categoricals=tuple(
                restore(encoders[item["encoder"]], item)
                for item in saved["categoricals"]
            ),
            crosses=tuple(restore(Cross, fields) for fields in saved["crosses"]),
        )


def shared_spec(specs: Sequence[FeatureSpec]) -> FeatureSpec:
    """One spec whose encoded columns serve all of these, which may differ only in widths and crosses."""
    if len({spec.encoding for spec in specs}) > 1:
        raise ValueError("the specs encode their inputs differently")
    return replace(
        specs[0],
        crosses=tuple(dict.fromkeys(cross for spec in specs for cross in spec.crosses)),
    )


DEFAULT_SPEC = FeatureSpec(
    inputs=(
        Input("age", "bigint", USER_ID),
        Input("user_district", "string", USER_ID),
        Input("gender", "string", USER_ID),
        Input("user_interest", "string", USER_ID),
        Input("category", "string", REQUEST_ID),
        Input("title", "string", REQUEST_ID),
        Input("description", "string", REQUEST_ID),
        Input("help_request_district", "string", REQUEST_ID),
        Input("price", "double", REQUEST_ID),
    ),
    numbers=("age", "price"),
    categoricals=(
        Vocabulary("user_district", DISTRICTS, width=200),
        Vocabulary("gender", GENDERS, width=200),
        Vocabulary("help_request_district", DISTRICTS, width=200),
        Hashed("title", size=300, width=300),
        Hashed("user_interest", size=200, width=200),
        Hashed("category", size=200, width=200),
        Hashed("description", size=400, width=240),
        Ranges("age", boundaries=tuple(range(10, 100, 10)), width=200),
    ),
    crosses=(Cross("cross", ("user_district", "help_request_district"), size=200),),
)

# Crosses that the default spec leaves out; add them with `with_crosses`.
AGE_CATEGORY = Cross("age_category", ("age", "category"), size=20)
GENDER_DISTRICT = Cross("gender_district", ("gender", "help_request_district"), size=20)
