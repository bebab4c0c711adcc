-- The bank's wording for each type of transaction, in order of precedence.
SELECT *
FROM (VALUES
    (1, 'pokupka:%', 'POS Purchase'),
    (2, 'oplata:%', 'Bill Payment'),
    (3, '%apple.com/bill%', 'Online Subscription'),
    (3, '%spotify ab%', 'Online Subscription'),
    (4, 'znyattya gotivky:%', 'ATM Withdrawal'),
    (5, 'perekaz vid%', 'P2P Transfer'),
    (5, 'perekaz na kartu%', 'P2P Transfer'),
    (5, 'p2p popovnennya%', 'P2P Transfer'),
    (6, 'popovnennya rahunku fop%', 'Business Account Funding'),
    (7, 'povernennya:%', 'Refund'),
    (8, 'interest_charge%', 'System Charge')
) AS rules (precedence, pattern, label)
