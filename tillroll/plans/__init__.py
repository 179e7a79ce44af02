"""One module per business domain: loyalty, delivery, subscriptions, ledger and retail."""
