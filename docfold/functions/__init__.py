"""Column expressions shared by the jobs; all run inside the JVM."""
from docfold.functions.names import full_name, person_label, trim_unicode
from docfold.functions.timestamps import checkpoint_instant, ntz, timestamp_text

__all__ = [
    "checkpoint_instant",
    "full_name",
    "ntz",
    "person_label",
    "timestamp_text",
    "trim_unicode",
]
