"""Import, train, apply and evaluate random forests for genre classification and popularity regression."""
