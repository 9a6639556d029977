"""ETL from raw exports to the warehouse's star schema."""
