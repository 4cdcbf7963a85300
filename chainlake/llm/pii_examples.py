"""Labelled examples of loosely written e-mail addresses and phone numbers, and of text that only looks like them.

All are invented: no address or number belongs to anybody.  Each line holds one candidate.
"""

PERSONAL = """\
write to jane.doe [at] example [dot] com
contact: bo(at)example.org
k.lind (at) example.net
mail info[at]example.co.uk for prices
author li_wei [at] example.edu, second floor
Questions go to press (at) example (dot) org.
e-mail: otto.k [at] example.de
support[at]example.io
Anna Berg, anna.berg(at)example.se
send it to sales (at) example.com today
maintainer: rob [at] example [dot] net
the editor, ed77 (at) example.info
my mail is tim(at)mail.example.fr
webmaster [at] example.com
call 212-555-0134 after six
phone: (415) 555-0187
Tel. 303 555 0112
office phone 503.555.0191
Anna Berg, 206-555-0143
Questions? (312) 555-0166
fax 617-555-0156
mobile 702 555 0129, evenings
reach us at (808) 555-0175 or by post
Bob Miller 919-555-0148
call toll-free 800-555-0199
our phone numbers: 404 555 0121, 404 555 0122
the desk is at 651-555-0110.
(213) 555-0102 is the front door
tel 480.555.0138
to book, ring 972-555-0164""".split("\n")

OTHER = """\
we meet (at) home.Then we leave
the signal [at] 3.5 volts
sold (at) 12.50 each
rows[at]table.size()
return items[at]index.next;
she looked (at) him.He smiled
value [at] step.count = 4
the price (at) close.Volume fell
peak (at) 440.0 Hz
buffer[at]offset.length
mail arrives (at) noon.Please wait
contact was made (at) dawn.Nobody spoke
100 200 3000
| 120 | 340 560 7800 | 90
rows 310 220 4100 5200
total 215 330 4410 units
part 045-220-1934
item 000-111-2222
serial 155-019-2231
build 100.200.3000
lot 314.159.2653
12 450 600 7500 33
between 300 400 5000 and more
sizes: 640 480 1024 768
weights 250 300 3500 grams
code 123-456-7890
tickets 110-120-1300
counts 222 333 4444 5555
7 281 993 1042 16
page 118 204 3310
phone sales 100 150 2000
a call at 120 130 1400 hours
sum 734 282 9915
model 720.480.1080 panel
checksum 918 273 6455
range 500 600 7000""".split("\n")
