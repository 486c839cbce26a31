"""Table-level operators of the shop: catalogue, orders, reports, checkout, fulfilment, maintenance."""
