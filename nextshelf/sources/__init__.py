"""Read tables and models, and publish results atomically so partial output is never visible."""
