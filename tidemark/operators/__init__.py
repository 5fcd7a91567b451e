"""DataFrame operators: cleansing, ids, dimensional modelling and history."""
