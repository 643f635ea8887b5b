"""Model fitting, either from sufficient statistics aggregated on executors or with MLlib."""
