"""Goal tracking pipeline: load API responses as raw documents and transform them into five typed tables."""
