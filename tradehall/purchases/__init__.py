"""The purchase pipeline, from buyer requests through the message topic to the archive."""
