"""Reading exports, loading bronze tables and writing results."""
