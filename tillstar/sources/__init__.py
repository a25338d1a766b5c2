"""Where data comes from and goes to: delivered feeds, staged CSV, warehouse tables, JDBC."""
