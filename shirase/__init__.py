"""shirase: Spark jobs that turn archives of published notice columns into tables.

Captured listing and article pages, landed issue files and earlier exports
are read as DataFrames; the jobs clean and segment the text, carry section
headings onto each notice, extract and normalise fields, look up regions,
rank notices against a watch list, and produce statistics, CSV exports,
report posts and daily digests, in batch or incrementally with Structured
Streaming.
"""

__version__ = "0.1.0"
