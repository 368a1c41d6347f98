"""Read and update all text fields of a row, including nested fields, as a single array."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    transform,
)


@dataclass(frozen=True)
class TextFields:
    """Top-level string ``columns`` and, optionally, the ``reply_text`` field of the ``replies`` struct array."""

    columns: tuple[str, ...]
    replies: str | None = None
    reply_text: str | None = None

    def gathered(self) -> Column:
        """Combine the row's texts into an array: top-level columns first, then replies in order."""
        top_level = array(*self.columns)
        return (
            concat(top_level, coalesce(col(self.replies)[self.reply_text], array()))
            if self.replies
            else top_level
        )

    def scattered(self, texts: Column) -> dict[str, Column]:
        """Map an array in :meth:`gathered` order back to its source columns. Null replies stay null."""
        updated_columns = {
            name: texts[index] for index, name in enumerate(self.columns)
        }
        if self.replies:
            updated_columns[self.replies] = transform(
                self.replies,
                lambda reply, index: reply.withField(
                    self.reply_text, texts[index + len(self.columns)]
                ),
            )
        return updated_columns

    def name_of(self, text_index: Column) -> Column:
        """Return the field name for an index into :meth:`gathered`, such as ``body`` or ``replies[2]``."""
        reply_name = format_string(
            f"{self.replies}[%d]", text_index - len(self.columns)
        )
        return coalesce(get(lit(list(self.columns)), text_index), reply_name)
