"""PII detection and redaction using strict patterns, plus loosely matched candidates classified by boosted trees."""
