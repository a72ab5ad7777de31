"""ETL plans that load raw JSON into staging and transform staging into the star schema."""
