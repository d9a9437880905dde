"""Training-data preparation for language models, as Spark jobs over a `documents` table."""
