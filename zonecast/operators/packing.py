"""Pack flag columns into a single bitmask to reduce storage and shuffle size.

Every column takes eight bytes in a shuffle or sort, and half of the household columns are flags.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from zonecast.functions.basics import quoted

_BITS = "_flag_bits"
# Fallback array of the row's original flag values. Null when every flag is 0 or 1.
_VALUES = "_flag_values"
_MAX_FLAGS = 31


class FlagPacker:
    """Losslessly packs and unpacks the int columns of `df` that are listed in `flag_cols`."""

    def __init__(self, df: DataFrame, flag_cols: Collection[str]) -> None:
        self._columns = df.columns
        int_flags = [
            name for name, dtype in df.dtypes if dtype == "int" and name in flag_cols
        ]
        self._flags = int_flags[:_MAX_FLAGS]

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the flag columns with a bitmask column and a fallback array column."""
        if not self._flags:
            return df
        flags = list(map(quoted, self._flags))
        bits_sql = " | ".join(f"shiftleft({flag}, {i})" for i, flag in enumerate(flags))
        values_sql = (
            f"if(({' | '.join(flags)}) IN (0, 1), NULL, array({', '.join(flags)}))"
        )
        other_cols = [quoted(name) for name in df.columns if name not in self._flags]
        return df.selectExpr(
            *other_cols, f"{bits_sql} AS {_BITS}", f"{values_sql} AS {_VALUES}"
        )

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Restore the flags and original column order. Columns added after packing come last."""
        flag_exprs = {
            name: f"{_unpack_flag_sql(i)} AS {quoted(name)}"
            for i, name in enumerate(self._flags)
        }
        available = [*self._flags, *packed_df.drop(_BITS, _VALUES).columns]
        names = [
            name
            for name in dict.fromkeys([*self._columns, *available])
            if name in available
        ]
        return packed_df.selectExpr(
            *(flag_exprs.get(name, quoted(name)) for name in names)
        )


def _unpack_flag_sql(index: int) -> str:
    """Return SQL to unpack one flag, using non-throwing functions to keep generated code short."""
    return f"if({_VALUES} IS NULL, shiftright({_BITS}, {index}) & 1, get({_VALUES}, {index}))"
