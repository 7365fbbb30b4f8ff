"""Statistical models of transactions and customers."""
