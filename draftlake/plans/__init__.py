"""Jobs over game data. Each module holds DataFrame-to-DataFrame functions and, for
use from a scheduler or the command line, a job of ``(spark, source_dir)`` that
reads the raw tables and returns the result."""
