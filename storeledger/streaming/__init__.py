"""Reports kept current with Structured Streaming as fact files arrive."""
