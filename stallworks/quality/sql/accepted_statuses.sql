SELECT unnest([
    'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered',
    'canceled', 'unavailable'
]) AS status
