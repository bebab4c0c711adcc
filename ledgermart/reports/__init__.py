"""Business reports on spending, accounts, customers, app usage and risk."""
