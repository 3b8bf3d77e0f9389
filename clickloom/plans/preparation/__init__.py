"""Jobs that turn raw tables into model input: encoding, vocabularies, buckets and splits."""
