"""Schemas, table readers, the text-export decoder and the job sinks."""
