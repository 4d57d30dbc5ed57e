"""Named entity recognition (NER) taggers and the Arrow UDF that runs them on executors."""
