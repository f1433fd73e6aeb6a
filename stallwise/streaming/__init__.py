"""Result tables maintained incrementally with Structured Streaming."""
