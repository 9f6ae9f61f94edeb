"""Labelled sentences from which the personal-data tagger learns.

All names, numbers and addresses are made up. ``{kind|...}`` marks personal
data; everything else is ordinary text, numbers included.
"""

EXAMPLES = """
Write to {email|jane.doe at mail dot example dot org} for the form
Reach me under {email|sam_k [at] post [dot] example [dot] com} any time
My address is {email|lee (at) example (dot) net} thanks
contact {email|info {at} shop {dot} example {dot} com} or visit us
send it to {email|rosa.m @ example . org} before noon
mail {email|t.brown at example dot com} today
Call {phone|(555) 010-2233} after six
Phone: {phone|555-010-4471} ask for Kim
tel. {phone|030 555 0199} in the office
my number is {phone|0555 010 331} call me
mobile {phone|0155-5010-2277} evenings only
ring {phone|(555) 013 9921} or come by
fax {phone|555.010.7788} if needed
telephone {phone|(0) 555 010 662} weekdays
Card number {card|4000 1234 5678 901} expires soon
credit card {card|4111/1111/1111/1112} on file
paid with card {card|3782-822463-10005} yesterday
visa {card|4000_1234_5678_9017} declined
client address {ip|10 . 0 . 12 . 7} was logged
IP {ip|192.168.10[.]44} tried again
host {ip|172[.]16[.]4[.]9} scanned the port
logged in from ip {ip|10(.)20(.)30(.)40} twice
In 2023 the firm sold 12,500 units for 3.4 million
Order 4381893557741609 was shipped on 12 May
The meeting at 10.30 in room 204 lasts 45 minutes
Version 2.4.1 fixes 17 bugs at last
See page 112, section 4.2.1 and table 7
Between 1990 and 2005 prices rose by 35 %
They met at 5 dot point near the 3 oaks
token = "9f3c21aa0b7e4d55c1e2f3a4b5c6d7e8f9a0b1c2" was found
the 4381893557741609 of 9870157079875996 and the
at 8646308210557563 thing from the first
thing that 114.203.152.12 was an address
for +1 (279) 555-0216 of the with
is mail4.name.09@mail5.example.com from there
Invoice 2024-000123 totals 1,299.00 dollars
ISBN 978-3-16-148410-0 is out of print
The score was 3-2 after 90 minutes
Add 250 g flour, 2 eggs and 100 ml milk
It costs 19.99 at the shop on 5th street
On 2024-03-01 at 12:45:10 the job ended
The ratio is 16:9 and the width 1920
Chapter 12 begins at page 310 of 1024
about 1500 people came at 8 o'clock
x = 10 ; y = 20 ; z = x + y
follow @someone at the fair
see &#169; 2024 all rights reserved
12345678901234567890 is a long number
### 4785380592391139$$$ de,&&& an%%%
9870157079875996 the, stly, erth
"""
