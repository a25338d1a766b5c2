"""Jobs composed from the operators: cleaning, the initial load, history, loading."""
