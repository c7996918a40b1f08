"""DataFrame-to-DataFrame operators: cleaning, modelling and reports."""
